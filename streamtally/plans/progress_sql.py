"""Expected-result SQL (DuckDB dialect) stating what the progress analyses return.

Each constant reads the views ``query_progress`` and ``stream_queries`` and
is used by the tests to check the Spark plans. Queries whose result is only
bounded (sketched percentiles) have none here.
"""

_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})"


def _instant(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{_ISO}') THEN try_cast({text} AS TIMESTAMPTZ) END)"


def _trunc(rate: str) -> str:
    return f"CAST(trunc(CASE WHEN isfinite({rate}) THEN {rate} ELSE 0.0 END) AS BIGINT)"


def _finite(rate: str) -> str:
    return f"(CASE WHEN isfinite({rate}) THEN {rate} END)"


def _nan(value: str) -> str:
    # NaN is neither finite nor infinite (isnan misses some stored NaN encodings).
    return f"(NOT isfinite({value}) AND NOT isinf({value}))"


_FLAT = f"""
flat AS (
  SELECT id AS query_id, runId AS run_id, name AS query_name, batchId AS batch_id,
         {_instant('timestamp')} AS ts, timestamp AS ts_text,
         numInputRows AS num_input_rows,
         inputRowsPerSecond AS input_rows_per_second,
         processedRowsPerSecond AS processed_rows_per_second,
         durationMs['addBatch'] AS add_batch_ms, durationMs['getBatch'] AS get_batch_ms,
         CASE WHEN map_contains(durationMs, 'getOffset') THEN durationMs['getOffset']
              ELSE durationMs['latestOffset'] END AS offset_ms,
         durationMs['queryPlanning'] AS query_planning_ms,
         durationMs['triggerExecution'] AS trigger_execution_ms,
         durationMs['walCommit'] AS wal_commit_ms,
         eventTime['avg'] AS event_time_avg, eventTime['max'] AS event_time_max,
         eventTime['min'] AS event_time_min, eventTime['watermark'] AS event_time_watermark,
         stateOperators[1].numRowsTotal AS state_rows_total,
         stateOperators[1].numRowsUpdated AS state_rows_updated,
         stateOperators[1].memoryUsedBytes AS state_memory_bytes,
         stateOperators AS state_operators,
         sources[1].startOffset AS start_offset, sources[1].endOffset AS end_offset
  FROM query_progress
), act AS (SELECT * FROM flat WHERE num_input_rows > 0)
"""

_PHASES = ("add_batch", "get_batch", "offset", "query_planning", "trigger_execution", "wal_commit")
_MARKS = ("avg", "max", "min", "watermark")

PROGRESS_FLATTEN_SQL = f"""
WITH {_FLAT}
SELECT query_id, run_id, query_name, batch_id, ts, num_input_rows, input_rows_per_second,
       processed_rows_per_second, add_batch_ms, get_batch_ms, offset_ms, query_planning_ms,
       trigger_execution_ms, wal_commit_ms, event_time_avg, event_time_max, event_time_min,
       event_time_watermark, state_rows_total, state_rows_updated, state_memory_bytes
FROM flat
"""

ACTIVE_BATCHES_SQL = f"""
WITH {_FLAT}
SELECT query_id, run_id, batch_id, ts, num_input_rows FROM act
"""

EVENT_TIME_MARKS_SQL = f"""
WITH {_FLAT}
SELECT query_id, run_id, batch_id,
       {", ".join(f"epoch_ms({_instant('event_time_' + m)}) AS {m}_ms" for m in _MARKS)}
FROM act
"""

_HAS = "coalesce(map_contains(durationMs, '{k}'), false)"

METRIC_GAPS_SQL = f"""
SELECT id AS query_id, runId AS run_id, count(*) AS active,
  count(*) FILTER (WHERE inputRowsPerSecond IS NULL OR {_nan('inputRowsPerSecond')}) AS no_input_rate,
  count(*) FILTER (WHERE processedRowsPerSecond IS NULL OR {_nan('processedRowsPerSecond')}) AS no_processed_rate,
  count(*) FILTER (WHERE NOT ({" AND ".join(_HAS.format(k=k) for k in ("addBatch", "getBatch", "queryPlanning", "triggerExecution", "walCommit"))}
                              AND ({_HAS.format(k="getOffset")} OR {_HAS.format(k="latestOffset")}))) AS no_durations,
  count(*) FILTER (WHERE {" OR ".join(_instant(f"eventTime['{m}']") + " IS NULL" for m in _MARKS)}) AS no_event_time,
  count(*) FILTER (WHERE coalesce(len(stateOperators), 0) = 0) AS no_state
FROM query_progress WHERE numInputRows > 0
GROUP BY id, runId
"""

INPUT_ROWS_TOTAL_SQL = f"""
WITH {_FLAT}
SELECT query_id, run_id, count(*) AS batches, CAST(sum(num_input_rows) AS BIGINT) AS input_rows
FROM act GROUP BY query_id, run_id
"""

INPUT_ROWS_RUNNING_SQL = f"""
WITH {_FLAT}
SELECT query_id, run_id, batch_id, num_input_rows,
       CAST(sum(num_input_rows) OVER (PARTITION BY query_id, run_id ORDER BY batch_id, ts_text
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS input_rows_cum
FROM act
"""


def _rate_summary(rate: str) -> str:
    return f"""
WITH {_FLAT}
SELECT query_id, run_id, CAST(sum({_trunc(rate)}) AS BIGINT) AS rate_sum,
       avg({_finite(rate)}) AS rate_mean,
       arg_max_null(CASE WHEN {_nan(rate)} THEN NULL ELSE {rate} END, (batch_id, ts_text)) AS rate_latest
FROM act GROUP BY query_id, run_id
"""


INPUT_RATE_SUMMARY_SQL = _rate_summary("input_rows_per_second")
PROCESSING_RATE_SUMMARY_SQL = _rate_summary("processed_rows_per_second")

PHASE_DURATIONS_TOTAL_SQL = f"""
WITH {_FLAT}
SELECT query_id, run_id, {", ".join(f"CAST(coalesce(sum({p}_ms), 0) AS BIGINT) AS {p}_ms" for p in _PHASES)}
FROM act GROUP BY query_id, run_id
"""

PHASE_DURATIONS_RUNNING_SQL = f"""
WITH {_FLAT}
SELECT query_id, run_id, batch_id,
  {", ".join(f"CAST(sum(coalesce({p}_ms, 0)) OVER (PARTITION BY query_id, run_id ORDER BY batch_id, ts_text RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS {p}_cum" for p in _PHASES)}
FROM act
"""

_MARK_ROWS = " UNION ALL ".join(
    f"SELECT query_id, run_id, '{m}' AS mark, CAST(epoch_ms({_instant('event_time_' + m)}) AS DOUBLE) AS ms FROM act"
    for m in _MARKS)

EVENT_TIME_SUMMARY_SQL = f"""
WITH {_FLAT}, marks AS ({_MARK_ROWS})
SELECT query_id, run_id, mark, count(ms) AS n, max(ms) AS max_ms, min(ms) AS min_ms, avg(ms) AS mean_ms,
       stddev_pop(ms) AS stddev_ms,
       {", ".join(f"quantile_cont(ms, {q}) AS {n}" for n, q in (("p50", 0.5), ("p75", 0.75), ("p95", 0.95), ("p98", 0.98), ("p99", 0.99), ("p999", 0.999)))}
FROM marks GROUP BY query_id, run_id, mark
"""

STATE_USAGE_SQL = f"""
WITH {_FLAT}, s AS (SELECT *, coalesce(len(state_operators), 0) > 0 AS has FROM act)
SELECT query_id, run_id,
  CAST(coalesce(sum(state_rows_total) FILTER (WHERE has), 0) AS BIGINT) AS sum_rows_total,
  CAST(coalesce(sum(state_rows_updated) FILTER (WHERE has), 0) AS BIGINT) AS sum_rows_updated,
  CAST(coalesce(sum(state_memory_bytes) FILTER (WHERE has), 0) AS BIGINT) AS sum_memory_bytes,
  max(state_rows_total) FILTER (WHERE has) AS peak_rows_total,
  max(state_memory_bytes) FILTER (WHERE has) AS peak_memory_bytes,
  arg_max_null(state_rows_total, (batch_id, ts_text)) FILTER (WHERE has) AS latest_rows_total,
  arg_max_null(state_memory_bytes, (batch_id, ts_text)) FILTER (WHERE has) AS latest_memory_bytes
FROM s GROUP BY query_id, run_id
"""

STATE_USAGE_BY_OPERATOR_SQL = f"""
WITH {_FLAT}, ops AS (
  SELECT query_id, run_id, batch_id, ts_text, unnest(state_operators) AS op,
         unnest(range(0, len(state_operators))) AS operator
  FROM act
)
SELECT query_id, run_id, CAST(operator AS INTEGER) AS operator, count(*) AS batches,
  CAST(coalesce(sum(op.numRowsTotal), 0) AS BIGINT) AS sum_rows_total,
  CAST(coalesce(sum(op.numRowsUpdated), 0) AS BIGINT) AS sum_rows_updated,
  CAST(coalesce(sum(op.memoryUsedBytes), 0) AS BIGINT) AS sum_memory_bytes,
  max(op.numRowsTotal) AS peak_rows_total, max(op.memoryUsedBytes) AS peak_memory_bytes,
  arg_max_null(op.numRowsTotal, (batch_id, ts_text)) AS latest_rows_total,
  arg_max_null(op.memoryUsedBytes, (batch_id, ts_text)) AS latest_memory_bytes
FROM ops GROUP BY query_id, run_id, operator
"""


def _decayed(rate: str) -> str:
    span = "((epoch_us(b.as_of) - epoch_us(b.first_ts)) / 1e6)"
    age = "((epoch_us(b.as_of) - epoch_us(v.ts)) / 1e6)"
    return f"""
WITH {_FLAT},
v AS (SELECT query_id, run_id, ts, CAST({_trunc(rate)} AS DOUBLE) AS v FROM act WHERE ts IS NOT NULL),
b AS (SELECT query_id, run_id, max(ts) AS as_of, min(ts) AS first_ts FROM v GROUP BY query_id, run_id)
SELECT v.query_id, v.run_id, b.as_of,
       CASE WHEN {span} > 0 THEN sum(v.v) / {span} END AS mean_rate,
       {", ".join(f"sum(v.v * exp(-{age} / {t}.0)) / {t}.0 AS {n}" for n, t in (("rate_1m", 60), ("rate_5m", 300), ("rate_15m", 900)))}
FROM v JOIN b USING (query_id, run_id)
GROUP BY v.query_id, v.run_id, b.as_of, b.first_ts
"""


DECAYED_RATES_SQL = _decayed("input_rows_per_second")
DECAYED_PROCESSING_RATES_SQL = _decayed("processed_rows_per_second")

IDLE_BATCH_SHARE_SQL = f"""
WITH {_FLAT}
SELECT query_id, run_id, count(*) AS records, count(*) FILTER (WHERE num_input_rows = 0) AS idle,
       (count(*) FILTER (WHERE num_input_rows = 0)) / count(*) AS idle_share
FROM flat GROUP BY query_id, run_id
"""

FALLING_BEHIND_BATCHES_SQL = f"""
WITH {_FLAT}, c AS (
  SELECT query_id, run_id, {_finite('input_rows_per_second')} AS i, {_finite('processed_rows_per_second')} AS p FROM act
)
SELECT query_id, run_id,
       count(*) FILTER (WHERE i IS NOT NULL AND p IS NOT NULL) AS compared,
       count(*) FILTER (WHERE i IS NOT NULL AND p IS NOT NULL AND p < i) AS behind,
       CASE WHEN count(*) FILTER (WHERE i IS NOT NULL AND p IS NOT NULL) > 0 THEN
         (count(*) FILTER (WHERE i IS NOT NULL AND p IS NOT NULL AND p < i))
         / (count(*) FILTER (WHERE i IS NOT NULL AND p IS NOT NULL)) END AS behind_share
FROM c GROUP BY query_id, run_id
"""

PHASE_SHARE_SQL = f"""
WITH {_FLAT}, t AS (
  SELECT query_id, {", ".join(f'coalesce(sum({p}_ms), 0) AS "{p}"' for p in _PHASES)} FROM act GROUP BY query_id
)
SELECT query_id,
  {", ".join(f'CASE WHEN "trigger_execution" <> 0 THEN "{p}" / "trigger_execution" END AS {p}_share' for p in _PHASES if p != "trigger_execution")}
FROM t
"""

_HOUR = "make_timestamp((epoch_us(ts) // 3600000000) * 3600000000)"

HOURLY_INGEST_BY_QUERY_SQL = f"""
WITH {_FLAT}
SELECT query_id, {_HOUR} AS hour_start, count(*) AS batches, CAST(sum(num_input_rows) AS BIGINT) AS input_rows
FROM act WHERE ts IS NOT NULL GROUP BY ALL
"""

STATE_GROWTH_HOURLY_SQL = f"""
WITH {_FLAT}
SELECT query_id, {_HOUR} AS hour_start, count(*) AS batches, max(state_rows_total) AS peak_rows_total,
       max(state_memory_bytes) AS peak_memory_bytes
FROM act WHERE ts IS NOT NULL AND coalesce(len(state_operators), 0) > 0 GROUP BY ALL
"""

QUERY_TOTALS_ACROSS_RUNS_SQL = f"""
WITH {_FLAT}
SELECT query_id, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE num_input_rows > 0) AS batches,
       CAST(sum(num_input_rows) FILTER (WHERE num_input_rows > 0) AS BIGINT) AS input_rows,
       min(ts) FILTER (WHERE num_input_rows > 0) AS first_ts,
       max(ts) FILTER (WHERE num_input_rows > 0) AS last_ts
FROM flat GROUP BY query_id HAVING count(*) FILTER (WHERE num_input_rows > 0) > 0
"""

QUERY_RESTARTS_SQL = f"""
WITH {_FLAT}, rep AS (
  SELECT query_id, count(*) AS replayed_batches FROM (
    SELECT query_id, batch_id FROM act GROUP BY query_id, batch_id HAVING count(DISTINCT run_id) >= 2
  ) GROUP BY query_id
)
SELECT f.query_id, count(DISTINCT f.run_id) AS runs, coalesce(any_value(rep.replayed_batches), 0) AS replayed_batches
FROM flat f LEFT JOIN rep USING (query_id) GROUP BY f.query_id
"""

BATCH_DURATION_PERCENTILES_SQL = f"""
WITH {_FLAT}
SELECT query_id, count(*) AS n,
       quantile_cont(trigger_execution_ms, 0.5) AS p50, quantile_cont(trigger_execution_ms, 0.9) AS p90,
       quantile_cont(trigger_execution_ms, 0.99) AS p99, max(trigger_execution_ms) AS max_ms
FROM act WHERE trigger_execution_ms IS NOT NULL GROUP BY query_id
"""

WATERMARK_LAG_SQL = f"""
WITH {_FLAT}, l AS (
  SELECT query_id, run_id, epoch_ms({_instant('event_time_max')}) AS mx,
         epoch_ms({_instant('event_time_watermark')}) AS wm FROM act
)
SELECT query_id, run_id, count(*) AS n, avg((mx - wm) / 1000.0) AS mean_lag_s,
       max((mx - wm) / 1000.0) AS max_lag_s, min((mx - wm) / 1000.0) AS min_lag_s
FROM l WHERE mx IS NOT NULL AND wm IS NOT NULL AND wm > 0 GROUP BY query_id, run_id
"""

DUPLICATE_PROGRESS_RECORDS_SQL = """
SELECT id AS query_id, runId AS run_id, batchId AS batch_id, timestamp, numInputRows AS num_input_rows,
       count(*) AS copies
FROM query_progress GROUP BY ALL HAVING count(*) > 1
"""

SOURCE_OFFSET_GAPS_SQL = f"""
WITH {_FLAT}, d AS (SELECT DISTINCT * FROM query_progress WHERE numInputRows > 0),
r AS (SELECT id AS query_id, runId AS run_id, batchId AS batch_id, timestamp AS ts_text,
             sources[1].startOffset AS s, sources[1].endOffset AS e FROM d),
last AS (SELECT query_id, batch_id, arg_max_null(e, ts_text) AS e FROM r GROUP BY query_id, batch_id),
prev AS (SELECT query_id, batch_id, lag(e) OVER (PARTITION BY query_id ORDER BY batch_id) AS pe,
                lag(batch_id) OVER (PARTITION BY query_id ORDER BY batch_id) AS pb FROM last)
SELECT r.query_id, r.run_id, r.batch_id, r.s AS start_offset, prev.pe AS previous_end_offset
FROM r JOIN prev USING (query_id, batch_id)
WHERE prev.pb IS NOT NULL AND (r.s IS NULL OR prev.pe IS NULL OR r.s <> prev.pe)
"""

SLOWEST_BATCHES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM query_progress WHERE numInputRows > 0),
r AS (SELECT id AS query_id, runId AS run_id, batchId AS batch_id, timestamp AS ts_text,
             durationMs['triggerExecution'] AS t FROM d WHERE durationMs['triggerExecution'] IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY t DESC, batch_id, run_id, ts_text) AS rank FROM r)
SELECT query_id, CAST(rank AS INTEGER) AS rank, run_id, batch_id, t AS trigger_execution_ms FROM k WHERE rank <= 5
"""

APP_POOLED_TOTALS_SQL = f"""
WITH {_FLAT}
SELECT q.app_id, count(DISTINCT a.query_id) AS queries, count(*) AS batches,
       CAST(sum(a.num_input_rows) AS BIGINT) AS input_rows,
       CAST(coalesce(sum(a.add_batch_ms), 0) AS BIGINT) AS add_batch_ms,
       CAST(coalesce(sum(a.offset_ms), 0) AS BIGINT) AS offset_ms,
       CAST(coalesce(sum(a.trigger_execution_ms), 0) AS BIGINT) AS trigger_execution_ms,
       CAST(coalesce(sum(a.state_rows_total), 0) AS BIGINT) AS state_rows_total
FROM act a JOIN stream_queries q ON q.query_id = a.query_id GROUP BY q.app_id
"""

# Registered metric name and the SQL aggregate that gives its Count sample.
_COUNTS = (
    ("num.Input.Rows", "coalesce(sum(num_input_rows), 0)"),
    ("input.Rows.PerSecond", f"sum({_trunc('input_rows_per_second')})"),
    ("processed.Rows.PerSecond", f"sum({_trunc('processed_rows_per_second')})"),
    ("Duration.Ms.Add.Batch", "coalesce(sum(add_batch_ms), 0)"),
    ("Duration.Ms.Get.Batch", "coalesce(sum(get_batch_ms), 0)"),
    ("Duration.Ms.Set.Offset", "coalesce(sum(offset_ms), 0)"),
    ("Duration.Ms.Query.Planning", "coalesce(sum(query_planning_ms), 0)"),
    ("Duration.Ms.Trigger.Execution", "coalesce(sum(trigger_execution_ms), 0)"),
    ("Duration.Ms.Wal.Commit", "coalesce(sum(wal_commit_ms), 0)"),
    ("event.Time.Avg", f"count({_instant('event_time_avg')})"),
    ("event.Time.Max", f"count({_instant('event_time_max')})"),
    ("event.Time.Min", f"count({_instant('event_time_min')})"),
    ("event.Time.Watermark", f"count({_instant('event_time_watermark')})"),
    ("State.Operators.Num.Rows.Total", "coalesce(sum(state_rows_total), 0)"),
    ("State.Operators.Num.Rows.Updated", "coalesce(sum(state_rows_updated), 0)"),
    ("State.Operators.Memory.Used.Bytes", "coalesce(sum(state_memory_bytes), 0)"),
)
_MAXES = tuple((f"event.Time.{m.capitalize()}", f"max(epoch_ms({_instant('event_time_' + m)}))") for m in _MARKS)

_SAMPLE_ROWS = " UNION ALL ".join(
    [f"SELECT q.app_id, '{n}' AS metric, 'Count' AS attribute, CAST({agg} AS DOUBLE) AS value "
     f"FROM act a JOIN stream_queries q ON q.query_id = a.query_id GROUP BY q.app_id" for n, agg in _COUNTS]
    + [f"SELECT q.app_id, '{n}' AS metric, 'Max' AS attribute, CAST({agg} AS DOUBLE) AS value "
       f"FROM act a JOIN stream_queries q ON q.query_id = a.query_id GROUP BY q.app_id" for n, agg in _MAXES])

PROGRESS_METRIC_SAMPLES_SQL = f"""
WITH {_FLAT}, s AS ({_SAMPLE_ROWS})
SELECT app_id || '.driver.Tally.' || metric AS name, attribute, value FROM s
"""

PROGRESS_METRIC_EXPORT_SQL = f"""
WITH {_FLAT}, s AS ({_SAMPLE_ROWS}),
n AS (
  SELECT app_id, attribute, value, metric LIKE '%PerSecond' AS meter,
         'spark_driver_tally_' ||
         CASE WHEN attribute = 'Max' THEN metric || '_time_ms'
              WHEN metric LIKE '%PerSecond' THEN left(metric, length(metric) - 9) || '_per_second_rate'
              ELSE metric || '_count' END AS raw
  FROM s
)
SELECT app_id, lower(regexp_replace(raw, '[^a-zA-Z0-9:]+', '_', 'g')) AS metric,
       CASE WHEN attribute = 'Max' OR meter THEN 'gauge' ELSE 'counter' END AS type, value
FROM n
"""

QUERY_HEALTH_SUMMARY_SQL = f"""
WITH {_FLAT}, c AS (
  SELECT *, num_input_rows > 0 AS act,
         {_finite('input_rows_per_second')} AS i, {_finite('processed_rows_per_second')} AS p,
         epoch_ms({_instant('event_time_max')}) AS mx, epoch_ms({_instant('event_time_watermark')}) AS wm
  FROM flat
)
SELECT query_id, count(DISTINCT run_id) AS runs, count(*) AS reports,
       1 - (count(*) FILTER (WHERE act)) / count(*) AS idle_share,
       count(*) FILTER (WHERE act) AS batches,
       CAST(coalesce(sum(num_input_rows) FILTER (WHERE act), 0) AS BIGINT) AS input_rows,
       quantile_cont(trigger_execution_ms, 0.5) FILTER (WHERE act) AS trigger_p50_ms,
       quantile_cont(trigger_execution_ms, 0.99) FILTER (WHERE act) AS trigger_p99_ms,
       CASE WHEN count(*) FILTER (WHERE act AND i IS NOT NULL AND p IS NOT NULL) > 0 THEN
         (count(*) FILTER (WHERE act AND i IS NOT NULL AND p IS NOT NULL AND p < i))
         / (count(*) FILTER (WHERE act AND i IS NOT NULL AND p IS NOT NULL)) END AS behind_share,
       avg((mx - wm) / 1000.0) FILTER (WHERE act AND mx IS NOT NULL AND wm IS NOT NULL AND wm > 0) AS mean_lag_s,
       arg_max_null(state_rows_total, (batch_id, ts_text))
         FILTER (WHERE act AND coalesce(len(state_operators), 0) > 0) AS latest_state_rows
FROM c GROUP BY query_id
"""

STREAM_OUTAGES_SQL = f"""
WITH t AS (
  SELECT id, {_instant('timestamp')} AS seen, list(DISTINCT runId) AS runs FROM query_progress GROUP BY ALL
), s AS (
  SELECT *, lag(seen) OVER w AS prior, lag(runs) OVER w AS runs_before
  FROM t WHERE seen IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY seen)
)
SELECT id AS query_id, prior AS last_seen, seen AS resumed_at, (epoch_us(seen) - epoch_us(prior)) / 1e6 AS silent_s,
       NOT list_has_any(runs, runs_before) AS restarted
FROM s WHERE epoch_us(seen) - epoch_us(prior) > 3600000000
"""

BATCH_COST_MODEL_SQL = """
WITH b AS (
  SELECT id, numInputRows / 1000.0::DOUBLE AS x, durationMs['triggerExecution']::DOUBLE AS y
  FROM query_progress WHERE numInputRows > 0 AND durationMs['triggerExecution'] IS NOT NULL
)
SELECT id AS query_id, count(*) AS batches,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS overhead_ms,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS ms_per_1000_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM b GROUP BY id
"""
