"""A log of streaming progress records, one JSON line per micro-batch report."""

from __future__ import annotations

import json
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamtally.schemas import PROGRESS_SCHEMA
from streamtally.sources.tables import ANY_AGE, is_folder

# How a line of Spark's event log begins when it holds a progress report.
PROGRESS_EVENT = '{"Event":"org.apache.spark.sql.streaming.StreamingQueryListener$QueryProgressEvent"'
KEPT_REPORTS = "spark.sql.streaming.numRecentProgressUpdates"


def write_progress_log(progress: DataFrame, path: str, mode: str = "append") -> None:
    """Write progress records (a DataFrame in the nested progress shape) as JSON Lines.

    Each record becomes one line; maps, lists and structs stay nested objects.
    """
    progress.write.mode(mode).option("ignoreNullFields", "false").json(path)


def logged_reports(spark: SparkSession, path: str, query: StreamingQuery) -> set[tuple[str, int, str]]:
    """Keys of the query's latest reports that the log at ``path`` already holds."""
    recent = [r["timestamp"] for r in query.recentProgress]
    if not recent or not is_folder(spark, path):
        return set()
    own = read_progress(spark, path).where(F.col("runId") == str(query.runId))
    last = own.agg(F.max("timestamp")).first()[0]
    kept = own.where(F.col("timestamp") >= min(min(recent), last or "")).select("runId", "batchId", "timestamp")
    return {tuple(r) for r in kept.collect()}


def record_progress(query: StreamingQuery, path: str, poll_seconds: float = 10.0,
                    until_stopped: bool = True) -> int:
    """Append the progress reports of a running query to ``path`` as JSON Lines.

    Polls ``recentProgress`` on the Spark driver, where the reports live, and
    appends each report not yet written as one line through the session's
    writer, so ``path`` may be any shared file system. Each poll adds whole
    files only, so a folder stream never sees half a report. Runs until the
    query stops (or once, with ``until_stopped=False``); returns the number of
    reports written. Reports already in the log are not written again, so it can
    be called repeatedly. ``recentProgress`` keeps the latest reports only
    (``spark.sql.streaming.numRecentProgressUpdates``). If reports may have been
    dropped before the first poll or between two, the new ones are written and an
    error is raised; ``progress_capture`` misses none.
    """
    spark = SparkSession.active()
    # Keys of the reports seen at the last poll: recentProgress never holds more,
    # so this stays bounded however long the query runs.
    seen = logged_reports(spark, path, query)
    written = 0
    # A full list holds one report fewer than the setting says.
    full = int(spark.conf.get(KEPT_REPORTS)) - 1
    while True:
        active = query.isActive
        fresh = []
        current = set()
        for report in query.recentProgress:
            key = (str(report["runId"]), report["batchId"], report["timestamp"])
            current.add(key)
            if key not in seen:
                text = getattr(report, "json", None)
                fresh.append(text.replace("\n", " ") if isinstance(text, str)
                             else json.dumps(report, separators=(",", ":"), default=str))
        missed = bool(current) and not seen & current and (bool(seen) or len(current) >= full)
        seen = current or seen
        if fresh:
            (spark.createDataFrame([(line,) for line in fresh], "value string")
             .coalesce(1).write.mode("append").text(path))
            written += len(fresh)
        if missed:
            raise RuntimeError(f"progress reports were dropped before a poll; poll more often or raise {KEPT_REPORTS}")
        if not until_stopped or not active:
            return written
        time.sleep(poll_seconds)


def read_progress(spark: SparkSession, path: str, streaming: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a progress log under the declared nested schema, in batch or as a stream."""
    if streaming:
        reader = (spark.readStream.schema(PROGRESS_SCHEMA).option("mode", "PERMISSIVE")
                  .option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.json(path)
    return (spark.read.schema(PROGRESS_SCHEMA).option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", "true").json(path))


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Every progress report in the event logs under ``path``, in the nested progress shape.

    Spark logs each report of each query once, however fast the batches follow.
    Applications must write their log as plain text (``spark.eventLog.enabled``
    on, ``spark.eventLog.compress`` off). The log leaves out a report's totals, so
    they are added up from its sources.
    """
    events = (spark.read.option("recursiveFileLookup", "true").text(path)
              .where(F.col("value").startswith(PROGRESS_EVENT)))
    totals = {"numInputRows": "long", "inputRowsPerSecond": "double", "processedRowsPerSecond": "double"}
    parts = ", ".join(f"{name}: {kind}" for name, kind in totals.items())
    reports = events.select(
        F.from_json("value", T.StructType([T.StructField("progress", PROGRESS_SCHEMA)]))["progress"].alias("report"),
        F.from_json("value", f"progress struct<sources: array<struct<{parts}>>>")["progress"]["sources"].alias("parts"))

    def total(name: str) -> Column:
        zero = F.lit(0).cast(totals[name])
        return F.aggregate("parts", zero, lambda so_far, part: so_far + F.coalesce(part[name], zero))

    return reports.select(*[(total(name) if name in totals else F.col("report")[name]).alias(name)
                            for name in PROGRESS_SCHEMA.names])
