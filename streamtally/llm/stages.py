"""The corpus operations as filters of a documents table.

Each takes and returns documents with all their columns, so they can be chained
in any order. Every decision is made per ``doc_id``; rows with a null one stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.common import maybe_in, stored
from streamtally.llm.decontaminate import benchmark_hits, remove_passages
from streamtally.llm.line_dedup import drop_shared_lines
from streamtally.llm.ngram_join import similar_groups
from streamtally.llm.quality_rules import judge_documents


def _with_text(docs: DataFrame, names: list[str], text: Column) -> DataFrame:
    """The named columns with a new text; ``n_chars``, where there is one, follows it."""
    new = {"text": text, "n_chars": F.length(text)}
    kinds = {f.name: f.dataType for f in docs.schema}
    return docs.select(*[new[n].cast(kinds[n]).alias(n) if n in new else F.col(n) for n in names])


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rejected = judge_documents(docs, labels).where(~F.col("kept")).select("doc_id")
    return docs.join(stored(rejected, "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_lines(docs: DataFrame) -> DataFrame:
    """Cut the lines that many documents share; a null text becomes an empty one."""
    return _with_text(drop_shared_lines(docs), docs.columns, F.col("text"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    copies = stored(similar_groups(docs).where("component_id <> doc_id").select("doc_id"), "copies")
    maybe = F.coalesce(maybe_in(docs, "doc_id", copies), F.lit(False))
    return docs.where(~maybe).unionByName(docs.where(maybe).join(copies, "doc_id", "left_anti").select(docs.columns))


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    # Stored in between, so that no task needs Python workers for both steps.
    hits = stored(benchmark_hits(docs, benchmark).where(F.size("spans") > 0), "hits")
    cut = stored(remove_passages(hits).toDF("_id", "_text", "_hash").dropDuplicates(["_id", "_hash"]), "cut")
    maybe = F.coalesce(maybe_in(docs, "doc_id", cut.withColumnRenamed("_id", "doc_id")), F.lit(False))
    changed = docs.where(maybe).join(cut, (F.col("doc_id") == F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left")
    return docs.where(~maybe).unionByName(_with_text(changed, docs.columns, F.coalesce("_text", "text")))
