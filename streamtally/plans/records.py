"""Analyses of landed postal records: decoding, file audits and windowed counts.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables
``zip_records`` (decoded rows, one per delivered line) and ``zip_lines``
(raw lines). The time of a record is ``listed_at``, when its file was first
listed in the landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.fields import field_counts, field_profile
from streamtally.operators.files import (
    file_row_counts as _file_row_counts, late_files, late_rows_by_hour, line_decode_stats,
    redelivered_files,
)
from streamtally.operators.history import daily_counts, launch_counts, utc_day
from streamtally.operators.keys import key_variants
from streamtally.operators.places import latest_versions, name_counts, surge_hours, unique_records
from streamtally.operators.windows import count_by, replay_window_counts
from streamtally.schemas import POSTAL_FIELDS, POSTAL_SCHEMA
from streamtally.session import work_folder
from streamtally.sources.json_files import decode_lines
from streamtally.sources.tables import overwrite_parts, read_table, written

ARRIVAL = "listed_at"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zip_records")


def decode_zip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines decoded under the declared schema, with a corrupt flag per line."""
    lines = read_table(spark, folder, "zip_lines")
    decoded = decode_lines(lines, "line", POSTAL_SCHEMA, keep=("file_name", "line_no"))
    return decoded.select("file_name", "line_no", *POSTAL_FIELDS, "corrupt")


def zip_line_decode_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, empty, malformed, mistyped, undeclared-field and clean lines."""
    lines = read_table(spark, folder, "zip_lines").select("file_name", "line")
    return line_decode_stats(lines, POSTAL_SCHEMA)


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per landed file with its arrival and modification times."""
    return _file_row_counts(_records(spark, folder))


def late_zip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files already behind the event-time watermark when they were listed."""
    return late_files(_records(spark, folder), delay="1 minute")


def redelivered_zip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files repeating an earlier file's content under a new name."""
    return redelivered_files(_records(spark, folder))


# Watermark of the replay: windows ending at or before it are closed.
REPLAY_WATERMARK = "2026-03-05T12:00:00Z"


def zip_window_counts_replay(spark: SparkSession, folder: str,
                             watermark: str = REPLAY_WATERMARK) -> DataFrame:
    """Batch twin of the streaming count: one-minute counts per postal code, closed by a watermark."""
    wm = F.lit(watermark).try_cast("timestamp")
    return replay_window_counts(_records(spark, folder), ["Zipcode"], ARRIVAL, "1 minute",
                                watermark=wm)


def zip_window_counts_closed(spark: SparkSession, folder: str) -> DataFrame:
    """What the streaming count has appended once every file is read: closed one-minute windows."""
    return replay_window_counts(_records(spark, folder), ["Zipcode"], ARRIVAL, "1 minute",
                                delay="1 minute")


def zip_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute windows sliding every minute, per postal code, once closed."""
    return replay_window_counts(_records(spark, folder), ["Zipcode"], ARRIVAL, "5 minutes",
                                slide="1 minute", delay="1 minute")


def zip_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Postal-code counts per closed hour of arrival."""
    return replay_window_counts(_records(spark, folder), ["Zipcode"], ARRIVAL, "1 hour",
                                delay="1 minute")


def state_type_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per state and postal-code type in closed hourly windows (ten-minute delay)."""
    return replay_window_counts(_records(spark, folder), ["State", "ZipCodeType"], ARRIVAL, "1 hour",
                                delay="10 minutes")


def zip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows per postal code over the whole history, without windows."""
    return count_by(_records(spark, folder).select("Zipcode"), "Zipcode")


def late_rows_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of arrival: rows an event-time stream with a one-minute delay would drop as late."""
    return late_rows_by_hour(_records(spark, folder), delay="1 minute")


def zip_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes stored in more than one text form, which the counts keep apart."""
    return key_variants(_records(spark, folder), "Zipcode")


def clean_zip_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """A table that holds each delivered record once; corrupt lines go to a quarantine table."""
    lines = decode_lines(read_table(spark, folder, "zip_lines"), "line", POSTAL_SCHEMA,
                         keep=("file_name", "line_no", "listed_at", "line"), flags=False)
    written(lines.where("corrupt").select("file_name", "line_no", "line"), "quarantined-lines")
    return written(unique_records(lines.where("NOT corrupt"), POSTAL_FIELDS), "clean-records")


def raw_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the raw lines with its types of value, to check the declared schema against."""
    counts = written(field_counts(read_table(spark, folder, "zip_lines"), POSTAL_SCHEMA), "field-counts")
    return field_profile(counts, POSTAL_SCHEMA)


def postal_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each record number, in whatever order its files arrived."""
    return latest_versions(_records(spark, folder), "RecordNumber", [f for f in POSTAL_FIELDS if f != "RecordNumber"])


def zip_surge_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a postal code has far more rows than the day before suggests."""
    return surge_hours(_records(spark, folder), "Zipcode", ARRIVAL)


def zip_counts_by_city_normalised(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per city, whatever the case, accents and outer blanks of its name."""
    return name_counts(_records(spark, folder), "City", "city")


def zip_daily_table_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Daily postal-code counts by producer time in one lasting table, launched for each day's new files.

    The first launch is repeated at the end, which changes nothing.
    """
    records, table = _records(spark, folder), work_folder(spark, "zip-daily-counts")
    days = [r[0] for r in records.select(F.unix_date(utc_day(F.col(ARRIVAL))).alias("day")).distinct().sort("day").collect()]
    for day in [*days, *days[:1]]:
        start, end = (F.timestamp_micros(F.lit(d * 86_400_000_000)) for d in (day, day + 1))
        listed = records.where((F.col(ARRIVAL) >= start) & (F.col(ARRIVAL) < end))
        overwrite_parts(launch_counts(listed, F.date_from_unix_date(F.lit(day))), table, ["day", "launch"])
    return daily_counts(spark.read.parquet(table)).select("day", "Zipcode", "count", "last_launch")
