"""Stream health analytics over progress records.

The input is a table or stream of progress records in the nested shape the
streaming engine reports (:data:`streamtally.schemas.PROGRESS_SCHEMA`). Every
metric is an ordinary aggregation, so the records of many queries and
applications are analysed together and in parallel.

Conventions: ``by`` names flat grouping columns and defaults to one query run,
``("query_id", "run_id")``; an empty ``by`` pools everything. Unless stated
otherwise, metrics read only active batches (records with input); idle
reports reuse the next batch's id and carry no metric values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.time import epoch_millis, floor_time, parse_instant, seconds_between
from streamtally.functions.values import finite_or_null, truncated_rate
from streamtally.operators.scan import exact_percentiles, null_safe_join, previous_in_order, running_sums, top_k

RUN = ("query_id", "run_id")

# The six trigger phases: flat column name and the durationMs keys it reads,
# the first present one winning. The offset phase is "getOffset" on older
# engines and "latestOffset" on newer ones.
PHASES: dict[str, tuple[str, ...]] = {
    "add_batch": ("addBatch",),
    "get_batch": ("getBatch",),
    "offset": ("getOffset", "latestOffset"),
    "query_planning": ("queryPlanning",),
    "trigger_execution": ("triggerExecution",),
    "wal_commit": ("walCommit",),
}

# The four event-time marks of a progress record's eventTime map.
MARKS = ("avg", "max", "min", "watermark")

_STATE_FIELDS = {"rows_total": "numRowsTotal", "rows_updated": "numRowsUpdated",
                 "memory_bytes": "memoryUsedBytes"}


def _duration(keys: tuple[str, ...]) -> Column:
    d = F.col("durationMs")
    *preferred, last = keys
    value = F.try_element_at(d, F.lit(last))
    for key in reversed(preferred):
        value = F.when(F.map_contains_key(d, F.lit(key)), F.try_element_at(d, F.lit(key))).otherwise(value)
    return value


def _mark(name: str) -> Column:
    return F.try_element_at(F.col("eventTime"), F.lit(name))


def progress_view(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flat columns for every analysis, plus the raw pieces some of them need.

    Adds to the flat columns of :func:`flatten_progress`: ``ts_text`` (the
    timestamp as written, used to order reports of one batch),
    ``state_operators``, ``start_offset`` and ``end_offset`` (first source),
    and any ``keep`` columns of the input. A damaged field only leaves its own
    column null.
    """
    first_state = F.get(F.col("stateOperators"), 0)
    first_source = F.get(F.col("sources"), 0)
    return df.select(
        F.col("id").alias("query_id"),
        F.col("runId").alias("run_id"),
        F.col("name").alias("query_name"),
        F.col("batchId").alias("batch_id"),
        parse_instant(F.col("timestamp")).alias("ts"),
        F.col("numInputRows").alias("num_input_rows"),
        F.col("inputRowsPerSecond").alias("input_rows_per_second"),
        F.col("processedRowsPerSecond").alias("processed_rows_per_second"),
        *[_duration(keys).alias(f"{name}_ms") for name, keys in PHASES.items()],
        *[_mark(m).alias(f"event_time_{m}") for m in MARKS],
        *[first_state[field].alias(f"state_{name}") for name, field in _STATE_FIELDS.items()],
        F.col("timestamp").alias("ts_text"),
        F.col("stateOperators").alias("state_operators"),
        first_source["startOffset"].alias("start_offset"),
        first_source["endOffset"].alias("end_offset"),
        *keep,
    )


FLAT_COLUMNS = (
    "query_id", "run_id", "query_name", "batch_id", "ts", "num_input_rows",
    "input_rows_per_second", "processed_rows_per_second",
    "add_batch_ms", "get_batch_ms", "offset_ms", "query_planning_ms", "trigger_execution_ms",
    "wal_commit_ms", "event_time_avg", "event_time_max", "event_time_min", "event_time_watermark",
    "state_rows_total", "state_rows_updated", "state_memory_bytes",
)


def flatten_progress(df: DataFrame) -> DataFrame:
    """One flat row per progress record: keys, time and the sixteen health values."""
    return progress_view(df).select(*FLAT_COLUMNS)


def active(view: DataFrame) -> DataFrame:
    """Only batches that read input; the filter ahead of every health metric."""
    return view.where(F.col("num_input_rows") > 0)


def active_batches(df: DataFrame) -> DataFrame:
    """Keys, time and input size of every active batch, repeats included."""
    return active(progress_view(df)).select("query_id", "run_id", "batch_id", "ts", "num_input_rows")


def _latest_order() -> Column:
    """Latest report first by batch id, then by its timestamp text."""
    return F.struct(F.col("batch_id").alias("_b"), F.col("ts_text").alias("_t"))


def _latest(value: Column, only: Column | None = None) -> Column:
    """Value of the latest report of the group (optionally among rows meeting ``only``)."""
    packed = F.struct(_latest_order().alias("_o"), value.alias("_v"))
    if only is not None:
        packed = F.when(only, packed)
    return F.max(packed)["_v"]


def event_time_marks(df: DataFrame) -> DataFrame:
    """Each active batch's event-time marks as epoch milliseconds (null when unparseable)."""
    v = active(progress_view(df))
    return v.select("query_id", "run_id", "batch_id",
                    *[epoch_millis(parse_instant(F.col(f"event_time_{m}"))).alias(f"{m}_ms") for m in MARKS])


def _missing_number(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def metric_gaps(df: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """Active batches lacking each of the five metric families, per group.

    Families are checked independently, so one damaged family never hides
    the others: input rate, processing rate, durations (all five fixed phases
    plus an offset phase), event time (all four marks parseable) and state.
    """
    d = F.col("durationMs")
    has = {k: F.coalesce(F.map_contains_key(d, F.lit(k)), F.lit(False))
           for k in ("addBatch", "getBatch", "queryPlanning", "triggerExecution", "walCommit",
                     "getOffset", "latestOffset")}
    durations_ok = (has["addBatch"] & has["getBatch"] & has["queryPlanning"]
                    & has["triggerExecution"] & has["walCommit"]
                    & (has["getOffset"] | has["latestOffset"]))
    marks_ok = F.lit(True)
    for m in MARKS:
        marks_ok = marks_ok & parse_instant(_mark(m)).isNotNull()
    rows = df.where(F.col("numInputRows") > 0).select(
        F.col("id").alias("query_id"), F.col("runId").alias("run_id"),
        _missing_number(F.col("inputRowsPerSecond")).alias("_no_in"),
        _missing_number(F.col("processedRowsPerSecond")).alias("_no_pr"),
        (~durations_ok).alias("_no_d"),
        (~marks_ok).alias("_no_e"),
        (F.coalesce(F.size(F.col("stateOperators")), F.lit(0)) <= 0).alias("_no_s"))
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if("_no_in").alias("no_input_rate"),
        F.count_if("_no_pr").alias("no_processed_rate"),
        F.count_if("_no_d").alias("no_durations"),
        F.count_if("_no_e").alias("no_event_time"),
        F.count_if("_no_s").alias("no_state"),
    )


def input_rows(df: DataFrame, by: Sequence[str] = RUN, running: bool = False,
               bucket_width: int = 4096) -> DataFrame:
    """The input-row counter: per group, or its value after each active batch.

    Running form: within a run, ordered by batch id then timestamp text; tied
    repeats share one value that includes all of them. Batch input only.
    """
    v = active(progress_view(df))
    if not running:
        return v.groupBy(*by).agg(F.count(F.lit(1)).alias("batches"),
                                  F.sum("num_input_rows").alias("input_rows"))
    out = running_sums(v.select(*by, "batch_id", "ts_text", "num_input_rows"), by,
                       ["batch_id", "ts_text"], {"input_rows_cum": F.col("num_input_rows")},
                       F.floor(F.col("batch_id") / bucket_width))
    return out.select(*by, "batch_id", "num_input_rows", "input_rows_cum")


def rate_summary(df: DataFrame, rate: str = "input_rows_per_second",
                 by: Sequence[str] = RUN) -> DataFrame:
    """A meter fed with truncated rates, plus the mean and the latest rate.

    ``rate_sum`` adds each batch's rate truncated to a whole number (null, NaN
    and infinity add 0); ``rate_mean`` averages the finite rates;
    ``rate_latest`` is the latest batch's rate (null when null or NaN).
    """
    v = active(progress_view(df))
    r = F.col(rate)
    return v.groupBy(*by).agg(
        F.sum(truncated_rate(r)).alias("rate_sum"),
        F.avg(finite_or_null(r)).alias("rate_mean"),
        _latest(F.when(~F.isnan(r), r)).alias("rate_latest"))


def input_rate(df: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """The input-rate meter per group: truncated sum, mean and latest input rate."""
    return rate_summary(df, "input_rows_per_second", by)


def processing_rate(df: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """The processing-rate meter per group: truncated sum, mean and latest processing rate."""
    return rate_summary(df, "processed_rows_per_second", by)


def phase_durations(df: DataFrame, by: Sequence[str] = RUN, running: bool = False,
                    bucket_width: int = 4096) -> DataFrame:
    """Cumulative milliseconds per trigger phase; a missing phase adds 0.

    ``triggerExecution`` contains the other phases, so the columns are never
    added together. Running form as in :func:`input_rows`.
    """
    v = active(progress_view(df))
    if not running:
        return v.groupBy(*by).agg(*[F.coalesce(F.sum(f"{p}_ms"), F.lit(0)).cast("long").alias(f"{p}_ms")
                                    for p in PHASES])
    values = {f"{p}_cum": F.col(f"{p}_ms") for p in PHASES}
    out = running_sums(v.select(*by, "batch_id", "ts_text", *[f"{p}_ms" for p in PHASES]), by,
                       ["batch_id", "ts_text"], values, F.floor(F.col("batch_id") / bucket_width))
    return out.select(*by, "batch_id", *values)


# Percentiles of a timer summary: exact form, and the cheaper sketch form.
EXACT_PERCENTILES = {"p50": 0.5, "p75": 0.75, "p95": 0.95, "p98": 0.98, "p99": 0.99, "p999": 0.999}
APPROX_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def event_time_summary(df: DataFrame, by: Sequence[str] = RUN, approx: bool = False,
                       accuracy: int = 10000) -> DataFrame:
    """Timer-style summary of each event-time mark, as epoch milliseconds.

    One row per group and mark, even when no value of the mark parses (then
    every statistic is null). Exact percentiles interpolate linearly between
    closest ranks and spread a long run over all tasks; ``approx`` uses a quantile
    sketch of relative rank error 1/``accuracy``, cheap for long histories.
    """
    v = active(progress_view(df))
    marks = v.select(*by, F.explode(F.array(*[
        F.struct(F.lit(m).alias("mark"),
                 epoch_millis(parse_instant(F.col(f"event_time_{m}"))).alias("ms"))
        for m in MARKS])).alias("_m")).select(*by, "_m.mark", "_m.ms")
    ms, group = F.col("ms"), [*by, "mark"]
    stats = [F.count(ms).alias("n"), F.max(ms).cast("double").alias("max_ms"), F.min(ms).cast("double").alias("min_ms"),
             F.avg(ms).alias("mean_ms"), F.stddev_pop(ms).alias("stddev_ms")]
    if approx:
        sketch = F.percentile_approx(ms, list(APPROX_PERCENTILES.values()), accuracy).alias("_p")
        out, names = marks.groupBy(*group).agg(*stats, sketch), APPROX_PERCENTILES
        pcts = [F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(names)]
    else:
        hour = F.floor(F.col("ms") / 3_600_000)
        exact = exact_percentiles(marks, group, "ms", EXACT_PERCENTILES, hour)
        out, pcts = null_safe_join(marks.groupBy(*group).agg(*stats), exact, group), list(EXACT_PERCENTILES)
    return out.select(*group, "n", "max_ms", "min_ms", "mean_ms", "stddev_ms", *pcts)


def _state_aggs(total: Column, updated: Column, memory: Column, present: Column) -> list[Column]:
    zero = F.lit(0).cast("long")
    return [
        F.coalesce(F.sum(F.when(present, total)), zero).alias("sum_rows_total"),
        F.coalesce(F.sum(F.when(present, updated)), zero).alias("sum_rows_updated"),
        F.coalesce(F.sum(F.when(present, memory)), zero).alias("sum_memory_bytes"),
        F.max(F.when(present, total)).alias("peak_rows_total"),
        F.max(F.when(present, memory)).alias("peak_memory_bytes"),
        _latest(total, present).alias("latest_rows_total"),
        _latest(memory, present).alias("latest_memory_bytes"),
    ]


def state_usage(df: DataFrame, by: Sequence[str] = RUN, operator: int = 0) -> DataFrame:
    """State of one stateful operator (the first by default): sums, peak and latest levels.

    Rows held and bytes used are levels, so their sums are kept only because
    counters report them; peak and latest are the meaningful figures.
    """
    v = active(progress_view(df))
    op = F.get(F.col("state_operators"), operator)
    return v.groupBy(*by).agg(*_state_aggs(op["numRowsTotal"], op["numRowsUpdated"],
                                           op["memoryUsedBytes"], op.isNotNull()))


def state_usage_by_operator(df: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """:func:`state_usage` for every stateful operator, keyed by its position."""
    v = active(progress_view(df))
    ops = v.select(*by, "batch_id", "ts_text",
                   F.posexplode("state_operators").alias("operator", "_op"))
    op = F.col("_op")
    return ops.groupBy(*by, F.col("operator").cast("int").alias("operator")).agg(
        F.count(F.lit(1)).alias("batches"),
        *_state_aggs(op["numRowsTotal"], op["numRowsUpdated"], op["memoryUsedBytes"], F.lit(True)))


# Decay constants of a meter's moving averages, in seconds, and their column names.
DECAY_WINDOWS = {"rate_1m": 60, "rate_5m": 300, "rate_15m": 900}


def decayed_rates(df: DataFrame, rate: str = "input_rows_per_second",
                  by: Sequence[str] = RUN, as_of: Column | None = None) -> DataFrame:
    """Mean rate and exponentially decayed rates of a meter at a point in time.

    Each active batch marks its truncated rate at its time; a mark of age a
    seconds contributes ``v * exp(-a / tau) / tau``. ``as_of`` defaults to
    each group's last batch time, which makes results repeatable; pass a
    timestamp column (for example ``F.current_timestamp()``) for live values,
    and marks after it are ignored. ``mean_rate`` divides the marks by the time
    from the group's first mark to ``as_of`` (null when that span is 0). Marks are
    first summed per minute, decayed to that minute's end. Only those sums, one row
    per group and minute, are then decayed on to ``as_of``.
    """
    out_by = list(by)
    # Pooling everything is one group under a constant key.
    by = out_by or ["_all"]
    v = (active(progress_view(df)).where(F.col("ts").isNotNull())
         .select(*out_by, F.lit(1).alias("_all"), "ts",
                 truncated_rate(F.col(rate)).cast("double").alias("_v")))
    if as_of is not None:
        v = v.where(F.col("ts") <= as_of)
    minute_end = floor_time(F.col("ts"), 60) + F.expr("INTERVAL 60 SECONDS")

    def decayed(value: str, later: str, earlier: str, seconds: int) -> Column:
        return F.sum(F.col(value) * F.exp(-seconds_between(F.col(later), F.col(earlier)) / F.lit(float(seconds))))

    minutes = v.withColumn("_end", minute_end).groupBy(*by, "_end").agg(
        (F.max("ts") if as_of is None else F.max(as_of)).alias("_last"),
        F.min("ts").alias("_first"), F.sum("_v").alias("_total"),
        *[decayed("_v", "_end", "ts", t).alias(f"_{name}") for name, t in DECAY_WINDOWS.items()])
    timed = minutes.withColumn("as_of", F.max("_last").over(Window.partitionBy(*by)))
    out = timed.groupBy(*by, "as_of").agg(
        F.min("_first").alias("_first"), F.sum("_total").alias("_total"),
        *[(decayed(f"_{name}", "as_of", "_end", t) / F.lit(float(t))).alias(name)
          for name, t in DECAY_WINDOWS.items()])
    span = seconds_between(F.col("as_of"), F.col("_first"))
    return out.select(*out_by, "as_of", F.when(span > 0, F.col("_total") / span).alias("mean_rate"),
                      *DECAY_WINDOWS)


# ---------------------------------------------------------------- health reports


def idle_batch_share(df: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """Share of progress reports that carried no input (which exported metrics skip)."""
    v = progress_view(df)
    return (v.groupBy(*by).agg(F.count(F.lit(1)).alias("records"),
                               F.count_if(F.col("num_input_rows") == 0).alias("idle"))
            .withColumn("idle_share", F.col("idle") / F.col("records")))


def falling_behind(df: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """How often batches processed rows slower than they arrived."""
    v = active(progress_view(df))
    i = finite_or_null(F.col("input_rows_per_second"))
    p = finite_or_null(F.col("processed_rows_per_second"))
    compared = i.isNotNull() & p.isNotNull()
    out = v.groupBy(*by).agg(F.count_if(compared).alias("compared"),
                             F.count_if(compared & (p < i)).alias("behind"))
    return out.withColumn("behind_share",
                          F.when(F.col("compared") > 0, F.col("behind") / F.col("compared")))


def phase_share(df: DataFrame, by: Sequence[str] = ("query_id",)) -> DataFrame:
    """Each phase's share of the whole-trigger milliseconds (null when that is 0)."""
    totals = phase_durations(df, by)
    t = F.col("trigger_execution_ms")
    parts = [p for p in PHASES if p != "trigger_execution"]
    return totals.select(*by, *[F.when(t != 0, F.col(f"{p}_ms") / t).alias(f"{p}_share") for p in parts])


def hourly_ingest(df: DataFrame, by: Sequence[str] = ("query_id",)) -> DataFrame:
    """Active batches and rows ingested per group per UTC hour of the trigger time."""
    v = active(progress_view(df)).where(F.col("ts").isNotNull())
    return (v.groupBy(*by, floor_time(F.col("ts"), 3600).alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("batches"), F.sum("num_input_rows").alias("input_rows")))


def state_growth_hourly(df: DataFrame, by: Sequence[str] = ("query_id",), operator: int = 0) -> DataFrame:
    """Peak state rows and memory per group per UTC hour, from one stateful operator."""
    op = F.get(F.col("state_operators"), operator)
    v = active(progress_view(df)).where(F.col("ts").isNotNull() & op.isNotNull())
    return (v.groupBy(*by, floor_time(F.col("ts"), 3600).alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("batches"),
                  F.max(op["numRowsTotal"]).alias("peak_rows_total"),
                  F.max(op["memoryUsedBytes"]).alias("peak_memory_bytes")))


def query_totals(df: DataFrame) -> DataFrame:
    """Per query, pooled over runs: runs, active batches, rows and first/last trigger time."""
    v = progress_view(df)
    act = F.col("num_input_rows") > 0
    out = v.groupBy("query_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_if(act).alias("batches"),
        F.sum(F.when(act, F.col("num_input_rows"))).alias("input_rows"),
        F.min(F.when(act, F.col("ts"))).alias("first_ts"),
        F.max(F.when(act, F.col("ts"))).alias("last_ts"))
    return out.where(F.col("batches") > 0)


def query_restarts(df: DataFrame) -> DataFrame:
    """Runs per query, and batch ids that read input under two or more runs."""
    v = progress_view(df)
    runs = v.groupBy("query_id").agg(F.count_distinct("run_id").alias("runs"))
    replayed = (active(v).groupBy("query_id", "batch_id")
                .agg(F.count_distinct("run_id").alias("_runs"))
                .where(F.col("_runs") >= 2)
                .groupBy("query_id").agg(F.count(F.lit(1)).alias("replayed_batches")))
    return (runs.join(replayed, "query_id", "left")
            .select("query_id", "runs",
                    F.coalesce("replayed_batches", F.lit(0).cast("long")).alias("replayed_batches")))


def trigger_percentiles(df: DataFrame, by: Sequence[str] = ("query_id",), approx: bool = False,
                        accuracy: int = 10000) -> DataFrame:
    """Distribution of whole-trigger milliseconds per group: n, p50, p90, p99 and max."""
    v = active(progress_view(df)).where(F.col("trigger_execution_ms").isNotNull())
    t = F.col("trigger_execution_ms")
    pcts = [0.5, 0.9, 0.99]
    dist = F.percentile_approx(t, pcts, accuracy) if approx else F.percentile(t, pcts)
    out = v.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), dist.alias("_p"), F.max(t).alias("max_ms"))
    kind = "long" if approx else "double"
    return out.select(*by, "n", *[F.col("_p")[i].cast(kind).alias(n)
                                  for i, n in enumerate(["p50", "p90", "p99"])], "max_ms")


def watermark_lag(df: DataFrame, by: Sequence[str] = RUN) -> DataFrame:
    """How far the watermark trails the newest event time, in seconds (epoch watermarks skipped)."""
    v = active(progress_view(df))
    mx = epoch_millis(parse_instant(F.col("event_time_max")))
    wm = epoch_millis(parse_instant(F.col("event_time_watermark")))
    rows = v.where(mx.isNotNull() & wm.isNotNull() & (wm > 0)).select(
        *by, ((mx - wm) / F.lit(1000.0)).alias("_lag"))
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("_lag").alias("mean_lag_s"),
                                 F.max("_lag").alias("max_lag_s"), F.min("_lag").alias("min_lag_s"))


def _comparable() -> list[Column]:
    """Every field of a progress record in a form that can be grouped on.

    Maps (which Spark cannot group by) become their entries sorted by key.
    """
    def entries(c: Column) -> Column:
        return F.array_sort(F.map_entries(c))
    return [
        F.col("id"), F.col("runId"), F.col("name"), F.col("timestamp"), F.col("batchId"),
        F.col("numInputRows"), F.col("inputRowsPerSecond"), F.col("processedRowsPerSecond"),
        entries(F.col("durationMs")).alias("durationMs"),
        entries(F.col("eventTime")).alias("eventTime"),
        F.transform("stateOperators", lambda s: F.struct(
            s["numRowsTotal"].alias("numRowsTotal"), s["numRowsUpdated"].alias("numRowsUpdated"),
            s["memoryUsedBytes"].alias("memoryUsedBytes"),
            entries(s["customMetrics"]).alias("customMetrics"))).alias("stateOperators"),
        F.col("sources"), F.col("sink"),
    ]


def duplicate_records(df: DataFrame) -> DataFrame:
    """Progress records written more than once (every field equal, NaN equal to NaN)."""
    keyed = df.select(*_comparable())
    return (keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.col("id").alias("query_id"), F.col("runId").alias("run_id"),
                    F.col("batchId").alias("batch_id"), "timestamp",
                    F.col("numInputRows").alias("num_input_rows"), "copies"))


def _identified(df: DataFrame) -> DataFrame:
    """The view of active batches with ``_record``, a hash that only exact repeats share."""
    record = F.xxhash64(F.struct(*_comparable()).cast("string"))
    return active(progress_view(df.withColumn("_record", record), keep=("_record",)))


def source_offset_gaps(df: DataFrame, bucket_width: int = 4096) -> DataFrame:
    """Active batches whose first source starts where the query's previous batch did not end.

    Repeated records count once; runs of a query pool. The previous batch is
    the last record (by timestamp text) of the greatest smaller batch id.
    """
    v = _identified(df)
    last_of_batch = v.groupBy("query_id", "batch_id").agg(
        F.max(F.struct(F.col("ts_text").alias("t"), F.col("end_offset").alias("e")))["e"]
        .alias("end_offset"))
    prev = previous_in_order(last_of_batch, ["query_id"], "batch_id", ["end_offset"],
                             F.floor(F.col("batch_id") / bucket_width))
    gaps = v.join(prev.select("query_id", "batch_id", "prev_batch_id", "prev_end_offset"),
                  ["query_id", "batch_id"])
    differs = F.col("start_offset").isNull() | F.col("prev_end_offset").isNull() \
        | (F.col("start_offset") != F.col("prev_end_offset"))
    return (gaps.where(F.col("prev_batch_id").isNotNull() & differs)
            .select("query_id", "run_id", "batch_id", "start_offset",
                    F.col("prev_end_offset").alias("previous_end_offset"), "ts_text", "_record")
            .distinct().drop("ts_text", "_record"))


def slowest_batches(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` slowest active batches of each query by whole-trigger time (repeats once)."""
    v = (_identified(df).where(F.col("trigger_execution_ms").isNotNull())
         .select("query_id", "run_id", "batch_id", "trigger_execution_ms", "ts_text", "_record").distinct())
    order = [F.col("trigger_execution_ms").desc(), F.col("batch_id").asc(),
             F.col("run_id").asc(), F.col("ts_text").asc()]
    return top_k(v, ["query_id"], order, k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "run_id", "batch_id", "trigger_execution_ms")


def with_app(df: DataFrame, queries: DataFrame) -> DataFrame:
    """Progress records with the ``app_id`` of their query; unknown queries are left out.

    ``queries`` has one row per query (``query_id``, ``app_id``); after
    aggregation it is joined by key, small enough for a runtime broadcast.
    """
    apps = queries.select(F.col("query_id").alias("_qid"), "app_id")
    return df.join(apps, df["id"] == apps["_qid"]).drop("_qid")


def app_pooled_totals(df: DataFrame, queries: DataFrame) -> DataFrame:
    """Per application, the counters a single driver-wide registry would hold."""
    v = active(progress_view(with_app(df, queries), keep=("app_id",)))
    zero = F.lit(0).cast("long")
    return v.groupBy("app_id").agg(
        F.count_distinct("query_id").alias("queries"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("num_input_rows").alias("input_rows"),
        *[F.coalesce(F.sum(f"{p}_ms"), zero).alias(f"{p}_ms")
          for p in ("add_batch", "offset", "trigger_execution")],
        F.coalesce(F.sum("state_rows_total"), zero).alias("state_rows_total"))


# The sixteen stream-health metrics as registered by the job: registered name,
# kind of metric and the flat progress column that feeds it. "Set.Offset" is
# the registered name of the offset phase.
HEALTH_METRICS: tuple[tuple[str, str, str], ...] = (
    ("num.Input.Rows", "counter", "num_input_rows"),
    ("input.Rows.PerSecond", "meter", "input_rows_per_second"),
    ("processed.Rows.PerSecond", "meter", "processed_rows_per_second"),
    ("Duration.Ms.Add.Batch", "counter", "add_batch_ms"),
    ("Duration.Ms.Get.Batch", "counter", "get_batch_ms"),
    ("Duration.Ms.Set.Offset", "counter", "offset_ms"),
    ("Duration.Ms.Query.Planning", "counter", "query_planning_ms"),
    ("Duration.Ms.Trigger.Execution", "counter", "trigger_execution_ms"),
    ("Duration.Ms.Wal.Commit", "counter", "wal_commit_ms"),
    ("event.Time.Avg", "timer", "event_time_avg"),
    ("event.Time.Max", "timer", "event_time_max"),
    ("event.Time.Min", "timer", "event_time_min"),
    ("event.Time.Watermark", "timer", "event_time_watermark"),
    ("State.Operators.Num.Rows.Total", "counter", "state_rows_total"),
    ("State.Operators.Num.Rows.Updated", "counter", "state_rows_updated"),
    ("State.Operators.Memory.Used.Bytes", "counter", "state_memory_bytes"),
)


def metric_samples(df: DataFrame, queries: DataFrame, source: str = "Tally") -> DataFrame:
    """Publish each application's health metrics as dotted-name samples.

    Rows ``(name, attribute, value)`` named ``<app_id>.driver.<source>.<metric>``:
    counters and meters give a ``Count`` (meters add truncated rates); timers
    give a ``Count`` of parseable marks and a ``Max`` in epoch milliseconds.
    One aggregation over all applications, then one row per sample.
    """
    v = active(progress_view(with_app(df, queries), keep=("app_id",)))
    zero = F.lit(0).cast("long")
    aggs: list[Column] = []
    samples: list[tuple[str, str, str]] = []
    for i, (metric, kind, column) in enumerate(HEALTH_METRICS):
        c = F.col(column)
        if kind == "counter":
            aggs.append(F.coalesce(F.sum(c), zero).cast("double").alias(f"_s{i}c"))
            samples.append((metric, "Count", f"_s{i}c"))
        elif kind == "meter":
            aggs.append(F.sum(truncated_rate(c)).cast("double").alias(f"_s{i}c"))
            samples.append((metric, "Count", f"_s{i}c"))
        else:
            parsed = parse_instant(c)
            aggs.append(F.count(parsed).cast("double").alias(f"_s{i}c"))
            aggs.append(F.max(epoch_millis(parsed)).cast("double").alias(f"_s{i}m"))
            samples.append((metric, "Count", f"_s{i}c"))
            samples.append((metric, "Max", f"_s{i}m"))
    per_app = v.groupBy("app_id").agg(*aggs)
    prefix = F.concat(F.col("app_id"), F.lit(f".driver.{source}."))
    rows = F.explode(F.array(*[
        F.struct(F.concat(prefix, F.lit(metric)).alias("name"), F.lit(attr).alias("attribute"),
                 F.col(col).alias("value"))
        for metric, attr, col in samples]))
    return per_app.select(rows.alias("_s")).select("_s.name", "_s.attribute", "_s.value")


def query_health_summary(df: DataFrame) -> DataFrame:
    """One row per streaming query pooling its runs, for a health overview.

    Runs, reports, idle share, active batches and rows, median and p99
    whole-trigger time, share of batches slower than arrival, mean watermark
    lag and the latest first-operator state size. Each part is an aggregation
    keyed by query, joined on that key.
    """
    by = ("query_id",)
    v = progress_view(df)
    act = F.col("num_input_rows") > 0
    i = finite_or_null(F.col("input_rows_per_second"))
    p = finite_or_null(F.col("processed_rows_per_second"))
    compared = act & i.isNotNull() & p.isNotNull()
    mx = epoch_millis(parse_instant(F.col("event_time_max")))
    wm = epoch_millis(parse_instant(F.col("event_time_watermark")))
    lag_ok = act & mx.isNotNull() & wm.isNotNull() & (wm > 0)
    op = F.get(F.col("state_operators"), 0)
    base = v.groupBy(*by).agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("reports"),
        F.count_if(act).alias("batches"),
        F.coalesce(F.sum(F.when(act, F.col("num_input_rows"))), F.lit(0).cast("long")).alias("input_rows"),
        F.percentile(F.when(act, F.col("trigger_execution_ms")), [0.5, 0.99]).alias("_p"),
        F.count_if(compared).alias("_compared"),
        F.count_if(compared & (p < i)).alias("_behind"),
        F.avg(F.when(lag_ok, (mx - wm) / F.lit(1000.0))).alias("mean_lag_s"),
        _latest(op["numRowsTotal"], act & op.isNotNull()).alias("latest_state_rows"))
    return base.select(
        *by, "runs", "reports", (1 - F.col("batches") / F.col("reports")).alias("idle_share"),
        "batches", "input_rows", F.col("_p")[0].alias("trigger_p50_ms"), F.col("_p")[1].alias("trigger_p99_ms"),
        F.when(F.col("_compared") > 0, F.col("_behind") / F.col("_compared")).alias("behind_share"),
        "mean_lag_s", "latest_state_rows")
