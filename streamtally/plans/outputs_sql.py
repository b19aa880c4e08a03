"""Expected-result SQL (DuckDB dialect) of the analyses of published counts."""

_FILES = """
WITH f AS (
  SELECT query_id, path, min(committed_at) AS committed_at
  FROM (SELECT query_id, committed_at, unnest(files) AS path FROM sink_commits)
  WHERE path IS NOT NULL GROUP BY ALL
)"""

PUBLISH_COMMITTED_COUNTS_SQL = f"""{_FILES}
SELECT query_id, window_start, window_end, key, count FROM sink_rows JOIN f USING (path)
"""

WINDOW_EMIT_LATENCY_SQL = f"""{_FILES}
SELECT f.query_id, window_start, window_end, min(committed_at) AS appended_at,
       (epoch_us(min(committed_at)) - epoch_us(window_end)) / 1e6 AS latency_s, any_value(q.delay) AS delay
FROM sink_rows JOIN f USING (path) LEFT JOIN stream_queries q ON q.query_id = f.query_id
GROUP BY f.query_id, window_start, window_end
"""

INGEST_OUTPUT_BALANCE_SQL = f"""{_FILES}, b AS (
  SELECT DISTINCT query_id, batch_id FROM sink_commits
), p AS (
  SELECT id, batchId, numInputRows AS n,
         row_number() OVER (PARTITION BY id, batchId ORDER BY timestamp DESC, runId DESC) AS place
  FROM query_progress WHERE numInputRows > 0
), r AS (
  SELECT query_id, count(*) AS batches, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_read
  FROM b LEFT JOIN p ON id = query_id AND batchId = batch_id AND place = 1 GROUP BY query_id
), c AS (
  SELECT query_id, CAST(sum(count) AS BIGINT) AS counted FROM sink_rows JOIN f USING (path) GROUP BY query_id
)
SELECT query_id, batches, rows_read, coalesce(counted, 0) AS rows_counted,
       rows_read - coalesce(counted, 0) AS outstanding
FROM r LEFT JOIN c USING (query_id)
"""

PUBLISHED_STATE_REPORT_SQL = f"""{_FILES}, n AS (
  SELECT ltrim(trim(Zipcode), '0') AS code, State AS state, count(*) AS n FROM zip_records
  WHERE Zipcode IS NOT NULL AND State IS NOT NULL GROUP BY ALL
), s AS (
  SELECT code, state FROM n QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, state) = 1
)
SELECT f.query_id, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day, s.state,
       count(DISTINCT ltrim(trim(key), '0')) AS codes, CAST(sum(count) AS BIGINT) AS rows
FROM sink_rows JOIN f USING (path) LEFT JOIN s ON s.code = ltrim(trim(key), '0')
WHERE f.query_id IN (SELECT query_id FROM stream_queries WHERE key_column = 'Zipcode')
GROUP BY ALL
"""
