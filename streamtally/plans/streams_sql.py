"""Expected results of the streaming plans as DuckDB SQL over the same tables."""

from streamtally.plans.progress_sql import INPUT_ROWS_TOTAL_SQL, PROGRESS_FLATTEN_SQL
from streamtally.plans.records_sql import ZIP_WINDOW_COUNTS_CLOSED_SQL

ZIP_WINDOW_COUNTS_STREAM_SQL = ZIP_WINDOW_COUNTS_DRAIN_SQL = ZIP_WINDOW_COUNTS_CLOSED_SQL
PROGRESS_INGEST_STREAM_SQL = PROGRESS_FLATTEN_SQL
INPUT_ROWS_LIVE_TOTALS_SQL = INPUT_ROWS_TOTAL_SQL

# Zipcode is the exactly named
# key's text (a string decoded, a number as written); a line that is not one
# JSON object counts under a null Zipcode; blank lines give no row.
ZIP_WINDOW_COUNTS_FROM_JSON_SQL = r"""
WITH l AS (
  SELECT listed_at, line FROM zip_lines WHERE NOT regexp_full_match(line, '[ \t\r\n]*')
), d AS (
  SELECT listed_at,
         CASE WHEN NOT starts_with(line, chr(65279)) AND json_valid(line) AND json_type(line) = 'OBJECT' THEN
              CASE json_type(line, '$.Zipcode')
                   WHEN 'VARCHAR' THEN json_extract_string(line, '$.Zipcode')
                   WHEN 'NULL' THEN NULL
                   ELSE CAST(json_extract(line, '$.Zipcode') AS VARCHAR) END
         END AS Zipcode
  FROM l
), w AS (
  SELECT Zipcode, make_timestamp((epoch_us(listed_at) // 60000000) * 60000000) AS window_start FROM d
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, Zipcode, count(*) AS count
FROM w GROUP BY ALL
HAVING window_end <= (SELECT make_timestamp(epoch_us(max(listed_at)) - 60000000) FROM zip_lines)
"""

# Files are read hour by hour of their listing. One further than six hours behind the
# newest file of earlier hours is never read.
LANDED_ROWS_AUDIT_SQL = """
WITH hours AS (
  SELECT epoch_us(listed_at) // 3600000000 AS hour, max(file_time) AS newest FROM zip_records GROUP BY 1
), limits AS (
  SELECT hour, max(newest) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 6 HOUR AS oldest
  FROM hours
), r AS (
  SELECT Zipcode, listed_at, coalesce(file_time < oldest, false) AS unread
  FROM zip_records JOIN limits ON hour = epoch_us(listed_at) // 3600000000
), w AS (
  SELECT *, make_timestamp((epoch_us(listed_at) // 60000000 + 1) * 60000000)
            <= (SELECT make_timestamp(epoch_us(max(listed_at)) - 60000000) FROM r WHERE NOT unread) AS closed
  FROM r
)
SELECT Zipcode, count(*) AS landed, count(*) FILTER (WHERE unread) AS unread,
       count(*) FILTER (WHERE NOT unread AND closed) AS published, count(*) FILTER (WHERE NOT unread AND NOT closed) AS open
FROM w GROUP BY Zipcode
"""

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"
_MARK = "CASE WHEN isfinite({0}) THEN trunc({0}) ELSE 0 END"
_DECAYED = "sum(coalesce({0}, 0) * exp(-(epoch_us(as_of) - epoch_us(t)) / 1e6 / {1})) / {1} AS {2}_{3}m"

APPLICATION_METERS_LIVE_SQL = f"""
WITH p AS (
  SELECT DISTINCT ON (runId, timestamp) app_id, CAST(timestamp AS TIMESTAMPTZ) AS t, numInputRows AS n,
         {_MARK.format("inputRowsPerSecond")} AS i, {_MARK.format("processedRowsPerSecond")} AS p
  FROM query_progress JOIN stream_queries ON id = query_id
  WHERE numInputRows > 0 AND regexp_full_match(timestamp, '{_ISO}')
), a AS (SELECT *, max(t) OVER (PARTITION BY app_id) AS as_of FROM p)
SELECT app_id, as_of, CAST(sum(n) AS BIGINT) AS input_rows,
       {", ".join(_DECAYED.format(column, 60 * m, name, m) for column, name in (("i", "input"), ("p", "processed")) for m in (1, 5, 15))}
FROM a GROUP BY app_id, as_of
"""
