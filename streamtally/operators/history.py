"""Lasting tables that grow with every launch: daily counts, and summaries of phase durations.

Each launch replaces the partitions that it has rows for (see
``sources.tables.overwrite_parts``), so it can be repeated after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.time import floor_time
from streamtally.operators.progress import PHASES, progress_view

# Size of the stored quantile sketches. Their rank error stays below half a percent;
# up to this many values they are exact.
SKETCH_SIZE = 800


def utc_day(ts: Column) -> Column:
    """The UTC date of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def launch_counts(records: DataFrame, launch: Column, clock: str = "file_time", key: str = "Zipcode") -> DataFrame:
    """What one launch adds to the table of daily counts: rows per ``day`` of the clock, ``launch`` and key.

    The table is partitioned by day and launch. A late file thus adds a partition to
    its day and leaves all others as they are.
    """
    return (records.groupBy(utc_day(F.col(clock)).alias("day"), key).agg(F.count(F.lit(1)).alias("count"))
            .withColumn("launch", launch))


def daily_counts(table: DataFrame, key: str = "Zipcode") -> DataFrame:
    """The table of daily counts with all launches added up: one row per day and key.

    ``last_launch`` is the latest launch that brought rows for the day.
    """
    latest = table.groupBy("day").agg(F.max("launch").alias("last_launch"))
    return table.groupBy("day", key).agg(F.sum("count").alias("count")).join(latest, "day")


def hourly_phases(progress: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One summary per query, trigger phase and hour: ``n``, ``max_ms`` and a quantile sketch of the milliseconds.

    Only active batches with a readable time count. ``phase`` is the phase's name in
    the progress report, or ``offset`` for either of its names.
    """
    names = {name: keys[0] if len(keys) == 1 else name for name, keys in PHASES.items()}
    values = F.explode(F.array(*[F.struct(F.lit(label).alias("phase"), F.col(f"{name}_ms").alias("ms"))
                                 for name, label in names.items()]))
    batches = progress_view(progress.where("numInputRows > 0")).where(F.col("ts").isNotNull())
    timed = batches.select("query_id", floor_time(F.col("ts"), 3600).alias("hour"), values.alias("_v"))
    return (timed.select("query_id", "hour", "_v.*").where("ms IS NOT NULL").groupBy("query_id", "phase", "hour")
            .agg(F.count("ms").alias("n"), F.max("ms").alias("max_ms"),
                 F.kll_sketch_agg_bigint("ms", size).alias("sketch")))


def phase_percentiles(hours: DataFrame, period: Column) -> DataFrame:
    """Percentiles of phase durations per query, phase and period, from :func:`hourly_phases` summaries alone.

    ``period`` is any grouping of whole hours, such as the day of ``hour``.
    """
    merged = hours.groupBy("query_id", "phase", period).agg(
        F.sum("n").alias("n"), F.max("max_ms").alias("max_ms"), F.kll_merge_agg_bigint("sketch").alias("_sketch"))
    return merged.select("*", *[F.kll_sketch_get_quantile_bigint("_sketch", F.lit(q)).alias(name)
                                for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))]).drop("_sketch")
