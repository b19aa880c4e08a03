"""What an application was doing while each of its micro-batches ran."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.time import floor_time, parse_instant
from streamtally.functions.values import finite_or_null
from streamtally.operators.scan import running_max, running_sums

HEAP_METRIC = "spark_driver_jvm_heap_used"
SLICE_SECONDS = 3600


def timed_batches(progress: DataFrame, queries: DataFrame) -> DataFrame:
    """Batches that read input, once each, with their application, ``start`` and ``end``."""
    trigger = F.col("durationMs")["triggerExecution"]
    start = parse_instant(F.col("timestamp"))
    batches = (progress.where((F.col("numInputRows") > 0) & (trigger > 0) & start.isNotNull())
               .select(F.col("id").alias("query_id"), F.col("runId").alias("run_id"), "timestamp",
                       trigger.alias("trigger_ms"), start.alias("start"))
               .dropDuplicates(["run_id", "timestamp"]))
    return (batches.join(queries.select("query_id", "app_id"), "query_id")
            .withColumn("end", F.timestamp_micros(F.unix_micros("start") + F.col("trigger_ms") * 1000)))


def batch_load(progress: DataFrame, queries: DataFrame, series: DataFrame) -> DataFrame:
    """Per batch: how many others of its application overlap it, and the driver's heap when it ended.

    A batch overlaps all that start before its end, but for those that have ended
    by its start. Both numbers are running counts along the application's time, so
    batches are never paired. ``series`` are relabelled samples; the latest finite
    heap value up to the batch's end counts, of several at one time the greatest.
    """
    batches = timed_batches(progress, queries)
    names = ["query_id", "run_id", "timestamp", "trigger_ms"]

    def events(df: DataFrame, at: str, place: int, heap: Column, *columns: Column | str) -> DataFrame:
        return df.select("app_id", F.col(at).alias("at"), F.lit(place).alias("place"), heap.alias("heap"), *columns)

    none = F.lit(None).cast("double")
    heap = series.where((F.col("metric") == HEAP_METRIC) & finite_or_null(F.col("value")).isNotNull() & F.col("app_id").isNotNull())
    # At one moment, ends and samples come before starts.
    along = (events(batches, "end", 0, none, *names)
             .unionByName(events(batches, "start", 1, none, *names))
             .unionByName(events(heap, "scraped_at", 0, F.col("value")), allowMissingColumns=True))
    is_batch, is_start = F.col("run_id").isNotNull(), F.col("place") == 1
    part = floor_time(F.col("at"), SLICE_SECONDS)
    counted = running_sums(along, ["app_id"], ["at", "place"], {
        "started": F.when(is_batch & is_start, 1), "ended": F.when(is_batch & ~is_start, 1)}, part)
    seen = running_max(counted, ["app_id"], ["at", "place"], "latest",
                       F.when(F.col("heap").isNotNull(), F.struct("at", "heap")), part)
    others = F.max(F.when(~is_start, F.col("started"))) - F.max(F.when(is_start, F.col("ended"))) - 1
    return (seen.where(is_batch).groupBy("app_id", *names)
            .agg(others.cast("long").alias("others"), F.max(F.when(~is_start, F.col("latest"))).alias("latest"))
            .select("app_id", *names, "others", F.col("latest.at").alias("heap_at"), F.col("latest.heap").alias("heap_used")))
