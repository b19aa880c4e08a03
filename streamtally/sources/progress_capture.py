"""Capture of every progress report of running streams, without polling.

A query remembers only its latest reports. Spark's event logger writes each one as
it happens, and can be attached while an application runs. It runs inside
Spark's driver and needs no Python callback. The class is internal to Spark, so
only :func:`attached_event_log` uses it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streamtally.schemas import PROGRESS_SCHEMA
from streamtally.sources.progress_log import read_event_log
from streamtally.sources.tables import file_system, is_folder

REPORT_KEY = ["runId", "batchId", "timestamp"]


@contextmanager
def attached_event_log(spark: SparkSession, folder: str) -> Iterator[str]:
    """Log the session's events to a new file in ``folder`` while the block runs.

    Yields the file's name. On leaving, all events that have happened are in it. The
    log also holds Spark's job and task events, about a kilobyte for each task.
    """
    files, at = file_system(spark, folder)
    files.mkdirs(at)
    at = files.makeQualified(at)
    context, jvm = spark._jsc.sc(), spark._jvm
    name = f"reports-{uuid.uuid4().hex[:12]}"
    conf = context.conf().clone().set("spark.eventLog.compress", "false").set("spark.eventLog.rolling.enabled", "false")
    none = getattr(getattr(jvm.scala, "None$"), "MODULE$")
    log = jvm.org.apache.spark.scheduler.EventLoggingListener(name, none, at.toUri(), conf, spark._jsc.hadoopConfiguration())
    log.start()
    context.addSparkListener(log)
    try:
        yield f"{folder}/{name}"
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(log)
        log.stop()


def record_reports(spark: SparkSession, log: str, table: str) -> None:
    """Append the reports in event logs under ``log`` to a Parquet table, each report once.

    Reports that the table already holds are left out, so a log can be recorded again.
    """
    reports = read_event_log(spark, log).dropDuplicates(REPORT_KEY)
    if is_folder(spark, table):
        reports = reports.join(read_reports(spark, table).select(REPORT_KEY), REPORT_KEY, "left_anti")
    reports.write.mode("append").parquet(table)


def read_reports(spark: SparkSession, table: str) -> DataFrame:
    """The recorded reports in the nested progress shape."""
    return spark.read.schema(PROGRESS_SCHEMA).parquet(table)
