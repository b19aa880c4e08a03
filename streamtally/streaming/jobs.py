"""Streaming jobs assembled from the sources, operators and sinks.

Each ``start_*`` function declares the plan and starts it; it returns the
``StreamingQuery``. Paths are arguments: the landing folder, the output
folder and a checkpoint folder on shared storage. Restarting with the same
checkpoint resumes where the last run stopped without rereading files or
writing any window twice. The shuffle partition count of a stateful job is
fixed by its checkpoint at the first start, so size
``spark.sql.shuffle.partitions`` for the final key volume before then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.time import floor_time, seconds_between
from streamtally.functions.values import truncated_rate
from streamtally.operators.history import utc_day
from streamtally.operators.progress import DECAY_WINDOWS, active, flatten_progress, progress_view
from streamtally.operators.relabel import Rule, relabel_metrics
from streamtally.operators.windows import stamp_arrival, windowed_counts
from streamtally.schemas import POSTAL_SCHEMA
from streamtally.sources.json_files import decode_lines, read_json_stream, read_lines_stream
from streamtally.sources.progress_log import read_progress
from streamtally.streaming.sinks import write_json_stream, write_table_stream

LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Files per micro-batch of the counting job. While a stream catches up on a
# backlog, each batch creates state for every window it touches until the
# watermark passes them, so bounded batches keep state to about one delay's
# worth of windows.
DEFAULT_FILES_PER_BATCH = 1000


def tune_file_listing(spark: SparkSession) -> None:
    """Resolve each micro-batch's files with at most one listing task per core.

    A file stream re-resolves the files of every batch; Spark's default spends
    one task per file (up to 10,000), which dominates batches of many small
    files. A value the user has set is left alone.
    """
    if spark.conf.get(LISTING_PARALLELISM, None) is None:
        spark.conf.set(LISTING_PARALLELISM, str(spark.sparkContext.defaultParallelism))


def file_time() -> Column:
    """The landed file's modification time, as the file system reports it (milliseconds).

    Used as an arrival clock it makes reruns repeatable; windows and
    watermarks are whole milliseconds, so the precision changes no window.
    """
    return F.col("_metadata.file_modification_time")


def window_counts_stream(spark: SparkSession, source: str, keys: Sequence[str] = ("Zipcode",),
                         size: str = "1 minute", slide: str | None = None, delay: str = "1 minute",
                         clock: Column | None = None, raw_lines: bool = False,
                         max_files_per_trigger: int | None = None,
                         max_file_age: str | None = None, flat: bool = True,
                         schema: T.StructType = POSTAL_SCHEMA) -> DataFrame:
    """The counting plan over a landing folder, not yet started.

    Records are decoded under the declared ``schema`` (``raw_lines`` decodes each
    text line itself, so a malformed line still counts under null keys). Each
    row is stamped with ``clock``: processing time by default, or for
    example :func:`file_time`. ``flat=False`` keeps ``window`` as a struct,
    written as a nested object.
    """
    tune_file_listing(spark)
    if raw_lines:
        # Stamp before decoding: file metadata is only visible on the scan itself.
        lines = stamp_arrival(read_lines_stream(spark, source, max_files_per_trigger, max_file_age),
                              "arrival", clock)
        stamped = decode_lines(lines, "line", schema, keep=("arrival",), flags=False)
    else:
        records = read_json_stream(spark, source, schema, max_files_per_trigger, max_file_age)
        stamped = stamp_arrival(records, "arrival", clock)
    return windowed_counts(stamped, list(keys), "arrival", size, slide, delay, flat)


def start_window_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                        keys: Sequence[str] = ("Zipcode",), size: str = "1 minute",
                        slide: str | None = None, delay: str = "1 minute",
                        clock: Column | None = None, raw_lines: bool = False,
                        trigger: str | None = None,
                        max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
                        max_file_age: str | None = None,
                        state_partitions: int | None = None, flat: bool = True,
                        schema: T.StructType = POSTAL_SCHEMA) -> StreamingQuery:
    """Count rows per key per window of arrival time; append each closed window once as JSON.

    ``max_files_per_trigger`` bounds each micro-batch (None: everything that
    has landed in one batch). ``state_partitions`` sets the number of state partitions when the
    checkpoint is new (by default the session's shuffle partition count);
    ``flat=False`` writes each window as a nested object.
    """
    counts = window_counts_stream(spark, source, keys, size, slide, delay, clock, raw_lines,
                                  max_files_per_trigger, max_file_age, flat, schema)
    return write_json_stream(counts, output, checkpoint, trigger, state_partitions=state_partitions)


def start_progress_ingest(spark: SparkSession, progress_folder: str, table: str, checkpoint: str,
                          trigger: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Read a progress log folder as a stream and append flat, typed rows to a table."""
    tune_file_listing(spark)
    records = read_progress(spark, progress_folder, streaming=True,
                            max_files_per_trigger=max_files_per_trigger)
    return write_table_stream(flatten_progress(records), table, checkpoint, trigger)


INPUT_ROWS_SCHEMA = "query_id string, run_id string, num_input_rows long"


def start_live_input_totals(progress: DataFrame, table: str, checkpoint: str,
                            trigger: str | None = None) -> StreamingQuery:
    """Append the input size of every active batch to a table as progress records arrive.

    :func:`live_input_totals` adds them up. The totals thus follow every
    micro-batch, and neither a state store nor Spark's driver has to hold them.
    """
    tune_file_listing(progress.sparkSession)
    sizes = active(progress_view(progress)).select("query_id", "run_id", "num_input_rows")
    return write_table_stream(sizes, table, checkpoint, trigger)


def live_input_totals(spark: SparkSession, table: str) -> DataFrame:
    """Per query run: active batches and rows ingested, up to the last finished micro-batch."""
    return (spark.read.schema(INPUT_ROWS_SCHEMA).parquet(table).groupBy("query_id", "run_id")
            .agg(F.count(F.lit(1)).alias("batches"), F.sum("num_input_rows").alias("input_rows")))


METER_MARKS_SCHEMA = "app_id string, ts timestamp, input_rows long, input_rate double, processed_rate double, day date"


def start_application_meters(progress: DataFrame, queries: DataFrame, table: str, checkpoint: str,
                             copies_within: str = "30 days", trigger: str | None = None) -> StreamingQuery:
    """Append one mark per active batch to a table, from which :func:`application_meters` reads the meters.

    ``queries`` names each query's application; reports of other queries are left
    out. A report written again counts once if it comes within ``copies_within``
    of the newest one. The stream remembers reports for that long and passes over older ones.
    """
    tune_file_listing(progress.sparkSession)
    rate = lambda name: truncated_rate(F.col(name)).cast("double")
    known = active(progress_view(progress)).where(F.col("ts").isNotNull()).join(queries.select("query_id", "app_id"), "query_id")
    once = known.withWatermark("ts", copies_within).dropDuplicatesWithinWatermark(["run_id", "ts_text"])
    marks = once.select("app_id", "ts", F.col("num_input_rows").alias("input_rows"),
                        rate("input_rows_per_second").alias("input_rate"),
                        rate("processed_rows_per_second").alias("processed_rate"), utc_day(F.col("ts")).alias("day"))
    return write_table_stream(marks, table, checkpoint, trigger, partition_by=("day",))


def application_meters(spark: SparkSession, table: str) -> DataFrame:
    """Each application's rows read and its decayed rates as of its latest batch.

    Marks are added up per minute first, decayed to the minute's end, and these
    sums are decayed on to the latest batch. So old marks never overflow, and
    an application that holds most of them is summed in all tasks.
    """
    marks = spark.read.schema(METER_MARKS_SCHEMA).parquet(table)
    rates = {f"{kind}_{name[5:]}": (f"{kind}_rate", tau) for kind in ("input", "processed") for name, tau in DECAY_WINDOWS.items()}

    def decayed(value: str, later: str, earlier: str, tau: int) -> Column:
        return F.sum(F.col(value) * F.exp(-seconds_between(F.col(later), F.col(earlier)) / F.lit(float(tau))))

    minute_end = F.timestamp_micros(F.unix_micros(floor_time(F.col("ts"), 60)) + 60_000_000)
    minutes = marks.withColumn("_end", minute_end).groupBy("app_id", "_end").agg(
        F.max("ts").alias("as_of"), F.sum("input_rows").alias("input_rows"),
        *[decayed(value, "_end", "ts", tau).alias(name) for name, (value, tau) in rates.items()])
    latest = minutes.groupBy("app_id").agg(F.max("as_of").alias("as_of"))
    return minutes.drop("as_of").join(latest, "app_id").groupBy("app_id", "as_of").agg(
        F.sum("input_rows").alias("input_rows"),
        *[(decayed(name, "as_of", "_end", tau) / F.lit(float(tau))).alias(name) for name, (_, tau) in rates.items()])


def start_relabel_export(samples: DataFrame, rules: list[Rule], table: str, checkpoint: str,
                         trigger: str | None = None) -> StreamingQuery:
    """Relabel metric samples as they land and append the labelled series to a table."""
    tune_file_listing(samples.sparkSession)
    return write_table_stream(relabel_metrics(samples, rules), table, checkpoint, trigger)
