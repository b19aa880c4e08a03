"""What counting streams published: their output files, as their commits list them.

``commits`` has one row per committed batch with the ``files`` it wrote. ``rows``
has the rows of all output files with their ``path``. A file that no commit lists
was left by a failed attempt and never counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.time import seconds_between
from streamtally.operators.history import utc_day
from streamtally.operators.keys import bare_code, states_of_codes


def committed_files(commits: DataFrame) -> DataFrame:
    """Each query's files once, with the time of the first commit that lists them."""
    files = commits.select("query_id", "committed_at", F.explode("files").alias("path"))
    return files.where("path IS NOT NULL").groupBy("query_id", "path").agg(F.min("committed_at").alias("committed_at"))


def published_rows(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Every row of every committed file, with the query it belongs to."""
    files = committed_files(commits).select("query_id", "path")
    return rows.join(files, "path").select("query_id", "window_start", "window_end", "key", "count")


def abandoned_files(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Paths of the files that no commit lists."""
    return rows.select("path").distinct().join(committed_files(commits), "path", "left_anti")


def emit_latency(rows: DataFrame, commits: DataFrame, queries: DataFrame) -> DataFrame:
    """Per query and window: when it was first appended, and how long after its end."""
    windows = rows.select("path", "window_start", "window_end").distinct()
    key = ["query_id", "window_start", "window_end"]
    first = windows.join(committed_files(commits), "path").groupBy(*key).agg(F.min("committed_at").alias("appended_at"))
    return first.join(queries.select("query_id", "delay"), "query_id", "left").select(
        *key, "appended_at", seconds_between(F.col("appended_at"), F.col("window_end")).alias("latency_s"), "delay")


def ingest_balance(rows: DataFrame, commits: DataFrame, progress: DataFrame) -> DataFrame:
    """Per query: rows read by its committed batches against rows counted in its files.

    A batch reported more than once counts with its latest report that read input.
    """
    reports = (progress.where("numInputRows > 0").groupBy(F.col("id").alias("query_id"), F.col("batchId").alias("batch_id"))
               .agg(F.max_by("numInputRows", F.struct("timestamp", "runId")).alias("read")))
    batches = (commits.select("query_id", "batch_id").distinct().join(reports, ["query_id", "batch_id"], "left")
               .groupBy("query_id").agg(F.count(F.lit(1)).alias("batches"), F.sum("read").alias("read")))
    counted = (rows.groupBy("path").agg(F.sum("count").alias("counted")).join(committed_files(commits), "path")
               .groupBy("query_id").agg(F.sum("counted").alias("counted")))
    read, found = (F.coalesce(c, F.lit(0).cast("long")) for c in ("read", "counted"))
    return batches.join(counted, "query_id", "left").select(
        "query_id", "batches", read.alias("rows_read"), found.alias("rows_counted"), (read - found).alias("outstanding"))


def state_report(published: DataFrame, queries: DataFrame, records: DataFrame, key: str = "Zipcode") -> DataFrame:
    """Published counts of postal codes per query, UTC day and state, with the number of codes.

    Only queries that count by ``key`` take part. Rows without a code, or with one
    that no record places in a state, are reported under a null state, so the
    report adds up to all published counts.
    """
    counting = queries.where(F.col("key_column") == key).select("query_id")
    codes = (published.join(counting, "query_id", "left_semi")
             .groupBy("query_id", utc_day(F.col("window_start")).alias("day"), bare_code(F.col("key")).alias("code"))
             .agg(F.sum("count").alias("n")))
    return (codes.join(states_of_codes(records, key), "code", "left").groupBy("query_id", "day", "state")
            .agg(F.count("code").alias("codes"), F.sum("n").alias("rows")))
