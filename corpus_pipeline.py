"""From raw documents to token ids for training.

Each stage works on what the one before it kept and is written to the shared
work folder before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.llm import stages
from streamtally.llm.common import documents, stored
from streamtally.llm.sentencepiece_codec import encode_texts, read_model
from streamtally.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules fitted to the ``labels`` table."""
    return stages.keep_good(docs, read_table(spark, sf_dir, "labels"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many of them share."""
    return stages.drop_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return stages.keep_one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table."""
    return stages.cut_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's ``doc_id`` and ``ids``."""
    return encode_texts(docs, read_model())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("sentencepiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
