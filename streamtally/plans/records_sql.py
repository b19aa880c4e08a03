"""Expected-result SQL (DuckDB dialect) stating what the record analyses return.

Each constant reads the tables as views named ``zip_records`` and
``zip_lines`` and is used by the tests to check the Spark plans.
"""

_FIELDS = ("RecordNumber, Zipcode, ZipCodeType, City, State, LocationType, Lat, Long, Xaxis, "
           "Yaxis, Zaxis, WorldRegion, Country, LocationText, Location, Decommisioned")

_ALL_NULL = " AND ".join(f"{f.strip()} IS NULL" for f in _FIELDS.split(","))

ZIP_COUNTS_SQL = """
SELECT Zipcode, count(*) AS count FROM zip_records GROUP BY Zipcode
"""


def _window_counts(keys: str, size_us: int, slide_us: int, delay_us: int | None,
                   watermark: str | None = None) -> str:
    """Closed windows of listed_at by ``keys``; windows start every ``slide_us``."""
    close = (f"TIMESTAMP '{watermark}'" if watermark else
             f"(SELECT make_timestamp(epoch_us(max(listed_at)) - {delay_us}) FROM zip_records)")
    return f"""
WITH w AS (
  SELECT {keys},
         make_timestamp((epoch_us(listed_at) // {slide_us}) * {slide_us} - k * {slide_us}) AS window_start
  FROM zip_records, range(0, {size_us // slide_us}) AS t(k)
)
SELECT window_start, window_start + INTERVAL {size_us // 1_000_000} SECOND AS window_end, {keys},
       count(*) AS count
FROM w
GROUP BY ALL
HAVING window_end <= {close}
"""


_MINUTE = 60_000_000
_HOUR = 3_600_000_000

ZIP_WINDOW_COUNTS_REPLAY_SQL = _window_counts("Zipcode", _MINUTE, _MINUTE, None, "2026-03-05 12:00:00")
ZIP_WINDOW_COUNTS_CLOSED_SQL = _window_counts("Zipcode", _MINUTE, _MINUTE, _MINUTE)
ZIP_SLIDING_COUNTS_SQL = _window_counts("Zipcode", 5 * _MINUTE, _MINUTE, _MINUTE)
ZIP_HOURLY_COUNTS_SQL = _window_counts("Zipcode", _HOUR, _HOUR, _MINUTE)
STATE_TYPE_WINDOW_COUNTS_SQL = _window_counts("State, ZipCodeType", _HOUR, _HOUR, 10 * _MINUTE)

FILE_ROW_COUNTS_SQL = f"""
SELECT file_name, max(listed_at) AS listed_at, max(file_time) AS file_time, count(*) AS rows,
       count(*) FILTER (WHERE {_ALL_NULL}) AS empty_records,
       count(*) FILTER (WHERE Zipcode = '736') AS hot_rows
FROM zip_records GROUP BY file_name
"""

LATE_ZIP_FILES_SQL = """
WITH f AS (
  SELECT file_name, max(listed_at) AS la, max(file_time) AS ft, count(*) AS n
  FROM zip_records GROUP BY file_name
), w AS (
  SELECT a.*, (SELECT max(b.ft) FROM f b WHERE b.la < a.la) - INTERVAL 1 MINUTE AS wb FROM f a
)
SELECT file_name, la AS listed_at, ft AS file_time, wb AS watermark_before,
       (epoch_us(wb) - epoch_us(ft)) / 1e6 AS lag_seconds, n AS rows
FROM w WHERE wb IS NOT NULL AND ft < wb
"""

REDELIVERED_ZIP_FILES_SQL = f"""
WITH f AS (
  SELECT file_name, max(listed_at) AS la, count(*) AS n,
         list(row({_FIELDS}) ORDER BY line_no) AS content
  FROM zip_records GROUP BY file_name
)
SELECT a.file_name, first(b.file_name ORDER BY b.la, b.file_name) AS original_file, any_value(a.n) AS rows
FROM f a JOIN f b ON a.content IS NOT DISTINCT FROM b.content AND b.la < a.la
GROUP BY a.file_name
"""

LATE_ROWS_HOURLY_SQL = """
WITH f AS (
  SELECT file_name, max(listed_at) AS la, max(file_time) AS ft, count(*) AS n
  FROM zip_records GROUP BY file_name
), w AS (
  SELECT a.*, (SELECT max(b.ft) FROM f b WHERE b.la < a.la) - INTERVAL 1 MINUTE AS wb,
         make_timestamp((epoch_us(ft) // 60000000 + 1) * 60000000) AS closes FROM f a
)
SELECT make_timestamp((epoch_us(la) // 3600000000) * 3600000000) AS hour_start,
       count(*) AS files, CAST(sum(n) AS BIGINT) AS rows,
       count(*) FILTER (WHERE closes <= wb) AS late_files,
       CAST(coalesce(sum(n) FILTER (WHERE closes <= wb), 0) AS BIGINT) AS late_rows,
       coalesce(sum(n) FILTER (WHERE closes <= wb), 0) / sum(n) AS late_share
FROM w GROUP BY ALL
"""

ZIP_KEY_VARIANTS_SQL = r"""
WITH v AS (
  SELECT CASE WHEN regexp_full_match(Zipcode, '\s*[0-9]+\s*')
              THEN regexp_replace(Zipcode, '^\s*0*([0-9]+?)\s*$', '\1') ELSE Zipcode END AS code,
         Zipcode AS raw, count(*) AS n
  FROM zip_records WHERE Zipcode IS NOT NULL GROUP BY ALL
)
SELECT code, count(*) AS variants, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE raw <> code), 0) AS BIGINT) AS off_canonical_rows
FROM v GROUP BY code HAVING count(*) > 1
"""

POSTAL_DIRECTORY_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY RecordNumber
                               ORDER BY file_time DESC, listed_at DESC, file_name DESC, line_no DESC) AS place
  FROM zip_records WHERE RecordNumber IS NOT NULL
), v AS (
  SELECT RecordNumber, count(*) AS versions FROM (SELECT DISTINCT {_FIELDS} FROM r) GROUP BY ALL
)
SELECT {_FIELDS}, file_time AS as_of, versions FROM r JOIN v USING (RecordNumber) WHERE place = 1
"""

ZIP_SURGE_HOURS_SQL = """
WITH h AS (
  SELECT make_timestamp((epoch_us(listed_at) // 3600000000) * 3600000000) AS hour_start, Zipcode, count(*) AS n
  FROM zip_records GROUP BY ALL
), e AS (
  SELECT a.hour_start, a.Zipcode, a.n AS count,
         greatest(1.0::DOUBLE, coalesce(sum(b.n), 0)::DOUBLE / 24) AS expected
  FROM h a LEFT JOIN h b ON a.Zipcode IS NOT DISTINCT FROM b.Zipcode AND b.hour_start < a.hour_start
                        AND b.hour_start >= a.hour_start - INTERVAL 24 HOUR
  GROUP BY a.hour_start, a.Zipcode, a.n
)
SELECT * FROM e
WHERE count > expected + 3 * sqrt(expected)
  AND hour_start >= (SELECT min(hour_start) FROM h) + INTERVAL 24 HOUR
"""

ZIP_DAILY_TABLE_UPKEEP_SQL = """
WITH r AS (SELECT epoch_us(file_time) // 86400000000 AS d, epoch_us(listed_at) // 86400000000 AS launch, Zipcode FROM zip_records),
latest AS (SELECT d, max(launch) AS last_launch FROM r GROUP BY d)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, Zipcode, count(*) AS count,
       DATE '1970-01-01' + CAST(last_launch AS INTEGER) AS last_launch
FROM r JOIN latest USING (d) GROUP BY d, Zipcode, last_launch
"""
