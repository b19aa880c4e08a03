"""Analyses of what counting streams published: ``sink_rows`` (rows of their output
files) and ``sink_commits`` (the files each batch committed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import outputs as O
from streamtally.operators.history import utc_day
from streamtally.session import work_folder
from streamtally.sources.tables import overwrite_parts, read_table, written


def _published(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "sink_rows"), read_table(spark, folder, "sink_commits")


def publish_committed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All committed rows as one table; paths of abandoned files go to a second one.

    The table is published twice, which leaves every row once.
    """
    rows, commits = _published(spark, folder)
    written(O.abandoned_files(rows, commits), "abandoned-files")
    published, table = O.published_rows(rows, commits), work_folder(spark, "published-counts")
    for _ in range(2):
        overwrite_parts(published.withColumn("day", utc_day(F.col("window_start"))), table, ["day"])
    return spark.read.parquet(table).select(published.columns)


def window_emit_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per query and closed window, how long after its end it was appended."""
    return O.emit_latency(*_published(spark, folder), read_table(spark, folder, "stream_queries"))


def ingest_output_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per query, rows read against rows counted in its published windows."""
    return O.ingest_balance(*_published(spark, folder), read_table(spark, folder, "query_progress"))


def published_state_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per query, day and state: postal codes and rows in the published counts."""
    return O.state_report(O.published_rows(*_published(spark, folder)), read_table(spark, folder, "stream_queries"),
                          read_table(spark, folder, "zip_records"))
