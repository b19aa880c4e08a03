"""What the timing of progress reports tells: silent periods and the cost of a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.time import floor_time, parse_instant, seconds_between
from streamtally.operators.scan import previous_in_order


def outages(progress: DataFrame, longest: float = 3600.0) -> DataFrame:
    """Periods of more than ``longest`` seconds without any report of a query.

    ``restarted`` tells that no run reported both before and after.
    """
    times = (progress.select(F.col("id").alias("query_id"), parse_instant(F.col("timestamp")).alias("at"), "runId")
             .where("at IS NOT NULL").groupBy("query_id", "at").agg(F.collect_set("runId").alias("runs")))
    steps = previous_in_order(times, ["query_id"], "at", ["runs"], floor_time(F.col("at"), 86_400))
    silent = seconds_between(F.col("at"), F.col("prev_at"))
    return steps.where(silent > longest).select(
        "query_id", F.col("prev_at").alias("last_seen"), F.col("at").alias("resumed_at"), silent.alias("silent_s"),
        (~F.arrays_overlap("runs", "prev_runs")).alias("restarted"))


def batch_costs(progress: DataFrame) -> DataFrame:
    """Per query, the least-squares line of batch duration over its input rows.

    The line is null where all batches have the same size, and its ``r2`` also
    where all take the same time.
    """
    batches = progress.where("numInputRows > 0").select(
        F.col("id").alias("query_id"), (F.col("numInputRows") / 1000).alias("x"),
        F.try_element_at("durationMs", F.lit("triggerExecution")).cast("double").alias("y")).where("y IS NOT NULL")
    sized, timed = (F.min(c) < F.max(c) for c in ("x", "y"))
    return batches.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("batches"), F.when(sized, F.regr_intercept("y", "x")).alias("overhead_ms"),
        F.when(sized, F.regr_slope("y", "x")).alias("ms_per_1000_rows"), F.when(sized & timed, F.regr_r2("y", "x")).alias("r2"))
