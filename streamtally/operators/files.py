"""Audits of landed record files: row counts, decode quality, late and
redelivered files. A file is the unit a folder stream consumes, so these
explain what the windowed counts saw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.json_lines import decode_json_line, line_is_blank, parse_json_line
from streamtally.functions.time import floor_time, seconds_between
from streamtally.schemas import POSTAL_FIELDS, POSTAL_SCHEMA


def _all_null(fields: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNull()
    return cond


def file_row_counts(records: DataFrame, hot_key: str = "736", key: str = "Zipcode") -> DataFrame:
    """Per landed file: arrival and modification time, rows, empty records and hot-key rows."""
    return records.groupBy("file_name").agg(
        F.max("listed_at").alias("listed_at"),
        F.max("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_all_null(POSTAL_FIELDS)).alias("empty_records"),
        F.count_if(F.col(key) == F.lit(hot_key)).alias("hot_rows"),
    )


def line_decode_stats(lines: DataFrame, schema: T.StructType = POSTAL_SCHEMA) -> DataFrame:
    """Per file: lines, empty lines and the decode outcome of the others, in one aggregation.

    ``lines`` holds every raw line (``file_name``, ``line``). Malformed lines
    are not one JSON object; mistyped ones are objects with a field of the
    wrong type; undeclared ones have a key outside the schema; clean ones are
    objects that are neither. Repeated lines count each time.
    """
    parses = parse_json_line(F.col("line"), schema)
    parsed = lines.select("file_name", line_is_blank(F.col("line")).alias("_blank"),
                          *[c.alias(n) for n, c in parses.items()])
    flags = decode_json_line(F.col("_parsed"), F.col("_keys"), schema)
    blank = F.col("_blank")
    obj = ~blank & ~flags["malformed"]
    mistyped = obj & flags["corrupt"]
    undeclared = obj & flags["undeclared"]
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("empty_lines"),
        F.count_if(~blank & flags["malformed"]).alias("malformed"),
        F.count_if(mistyped).alias("mistyped"),
        F.count_if(undeclared).alias("undeclared"),
        F.count_if(obj & ~mistyped & ~undeclared).alias("clean"))


def files_of(records: DataFrame) -> DataFrame:
    """One row per file: ``file_name``, ``listed_at``, ``file_time`` and ``rows``."""
    return records.groupBy("file_name").agg(
        F.max("listed_at").alias("listed_at"), F.max("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("rows"))


def watermark_before_arrival(files: DataFrame, delay: str = "1 minute",
                             bucket_seconds: int = 60) -> DataFrame:
    """Per file, the event-time watermark standing when it was listed.

    ``watermark_before`` = greatest ``file_time`` over files listed strictly
    earlier, minus ``delay``; null for the first arrivals. Computed as a
    two-level prefix maximum over arrival-time buckets, so no task ever orders
    all files.
    """
    per_arrival = files.groupBy("listed_at").agg(F.max("file_time").alias("_ft"))
    bucketed = per_arrival.withColumn("_bucket", floor_time(F.col("listed_at"), bucket_seconds))
    per_bucket = bucketed.groupBy("_bucket").agg(F.max("_ft").alias("_bft"))
    # One row per arrival bucket: its size follows the time span, not the data volume.
    earlier_buckets = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_prefix = per_bucket.select("_bucket", F.max("_bft").over(earlier_buckets).alias("_before_bucket"))
    earlier_in_bucket = (Window.partitionBy("_bucket").orderBy("listed_at")
                         .rowsBetween(Window.unboundedPreceding, -1))
    prefix = (bucketed.withColumn("_in_bucket", F.max("_ft").over(earlier_in_bucket))
              .join(bucket_prefix, "_bucket", "left")
              .select("listed_at",
                      (F.greatest("_in_bucket", "_before_bucket") - F.expr(f"INTERVAL {delay}"))
                      .alias("watermark_before")))
    return files.join(prefix, "listed_at", "left")


def late_files(records: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Files whose producer time is already behind the watermark when they arrive."""
    marked = watermark_before_arrival(files_of(records), delay)
    return (marked.where(F.col("file_time") < F.col("watermark_before"))
            .select("file_name", "listed_at", "file_time", "watermark_before",
                    seconds_between(F.col("watermark_before"), F.col("file_time")).alias("lag_seconds"),
                    "rows"))


def _row_hash(seed_tag: str, *position: Column) -> Column:
    parts: list[Column] = [F.lit(seed_tag), *position]
    for f in POSTAL_FIELDS:
        parts += [F.col(f), F.col(f).isNull()]
    return F.xxhash64(*parts)


def line_positions(records: DataFrame, bucket_lines: int = 65536) -> DataFrame:
    """Records with ``_pos``, the 1-based rank of each row in its file by line number.

    Ranks are taken within blocks of ``bucket_lines`` line numbers, so a huge
    file is ranked by several tasks; rows past a file's first block add the
    row count of the blocks before theirs. Only very large files have such
    rows, so that small table joins back without moving the other rows.
    """
    block = F.floor(F.col("line_no") / bucket_lines)
    blocked = records.withColumn("_block", block)
    local = blocked.withColumn(
        "_local", F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("line_no")))
    sizes = blocked.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.withColumn("_before", F.sum("_n").over(earlier))
               .where(F.col("_before").isNotNull()).select("file_name", "_block", "_before"))
    joined = local.join(offsets, ["file_name", "_block"], "left")
    return joined.withColumn("_pos", F.col("_local") + F.coalesce(F.col("_before"), F.lit(0))) \
        .drop("_block", "_local", "_before")


def content_fingerprints(records: DataFrame) -> DataFrame:
    """One row per file with a fingerprint of its content, line order included.

    Each row is hashed with its position in the file and every declared
    field, with null flags so null never equals a value. XOR over the file and
    the line count form the fingerprint; two independent 64-bit hashes make an
    accidental match negligible.
    """
    ranked = line_positions(records)
    return ranked.groupBy("file_name").agg(
        F.max("listed_at").alias("listed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.bit_xor(_row_hash("a", F.col("_pos"))).alias("_h1"),
        F.bit_xor(_row_hash("b", F.col("_pos"))).alias("_h2"))


def possibly_repeated(records: DataFrame) -> DataFrame:
    """The records of files that may share their content with another file.

    Told by the number of rows and a hash that ignores their order, so that most
    files need not be sorted to find out that nothing repeats them.
    """
    rough = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"), F.bit_xor(_row_hash("")).alias("_h"))
    repeated = rough.groupBy("_n", "_h").count().where("count > 1")
    return records.join(rough.join(repeated, ["_n", "_h"]), "file_name", "left_semi")


def redelivered_files(records: DataFrame) -> DataFrame:
    """Files repeating an earlier-listed file's content under a new name.

    ``original_file`` is the earliest-listed file with the same content (ties
    by name). Files listed together with the original are not redeliveries.
    """
    prints = content_fingerprints(possibly_repeated(records))
    content = ["rows", "_h1", "_h2"]
    first = prints.groupBy(*content).agg(
        F.min(F.struct("listed_at", "file_name")).alias("_first"))
    return (prints.join(first, content)
            .where(F.col("listed_at") > F.col("_first.listed_at"))
            .select("file_name", F.col("_first.file_name").alias("original_file"), "rows"))


def late_rows_by_hour(records: DataFrame, delay: str = "1 minute", window_seconds: int = 60) -> DataFrame:
    """Per UTC hour of arrival: files and rows, and those an event-time stream would drop.

    A file's rows are lost when the window of its producer time had closed
    before the file was listed: the window's end is at or before the watermark
    (see :func:`watermark_before_arrival`). Rows behind the watermark whose window
    is still open are counted.
    """
    marked = watermark_before_arrival(files_of(records), delay)
    window_end = floor_time(F.col("file_time"), window_seconds) + F.expr(f"INTERVAL {window_seconds} SECONDS")
    late = F.coalesce(window_end <= F.col("watermark_before"), F.lit(False))
    out = marked.groupBy(floor_time(F.col("listed_at"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"),
        F.count_if(late).alias("late_files"),
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0).cast("long")).alias("late_rows"))
    return out.withColumn("late_share", F.col("late_rows") / F.col("rows"))
