"""Stream health analyses over the ``query_progress`` table (one nested progress
record per micro-batch report) and ``stream_queries`` (one row per query)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import progress as P
from streamtally.operators import reports
from streamtally.operators.history import hourly_phases, phase_percentiles, utc_day
from streamtally.operators.load import batch_load
from streamtally.operators.relabel import load_rules, relabel_metrics
from streamtally.sources.tables import read_table, written


def _progress(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "query_progress")


def _queries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stream_queries")


def progress_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per progress record."""
    return P.flatten_progress(_progress(spark, folder))


def active_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Progress records of batches that read input."""
    return P.active_batches(_progress(spark, folder))


def event_time_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time marks of each active batch as epoch milliseconds."""
    return P.event_time_marks(_progress(spark, folder))


def metric_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per query run, active batches lacking each metric family."""
    return P.metric_gaps(_progress(spark, folder))


def input_rows_total(spark: SparkSession, folder: str) -> DataFrame:
    """Rows ingested per query run (the input-row counter)."""
    return P.input_rows(_progress(spark, folder))


def input_rows_running(spark: SparkSession, folder: str) -> DataFrame:
    """The input-row counter after each active batch."""
    return P.input_rows(_progress(spark, folder), running=True)


def input_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated-sum input-rate meter, mean and latest rate per run."""
    return P.input_rate(_progress(spark, folder))


def processing_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated-sum processing-rate meter, mean and latest rate per run."""
    return P.processing_rate(_progress(spark, folder))


def phase_durations_total(spark: SparkSession, folder: str) -> DataFrame:
    """The six phase-duration counters per run."""
    return P.phase_durations(_progress(spark, folder))


def phase_durations_running(spark: SparkSession, folder: str) -> DataFrame:
    """The six phase-duration counters after each active batch."""
    return P.phase_durations(_progress(spark, folder), running=True)


def event_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Timer summary of each event-time mark per run, exact percentiles."""
    return P.event_time_summary(_progress(spark, folder))


def event_time_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Timer summary of each event-time mark per run, sketched percentiles."""
    return P.event_time_summary(_progress(spark, folder), approx=True)


def state_usage(spark: SparkSession, folder: str) -> DataFrame:
    """First stateful operator's sums, peak and latest levels per run."""
    return P.state_usage(_progress(spark, folder))


def state_usage_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    """State sums, peak and latest levels for every stateful operator per run."""
    return P.state_usage_by_operator(_progress(spark, folder))


def decayed_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and decayed input-rate meter values per run."""
    return P.decayed_rates(_progress(spark, folder), "input_rows_per_second")


def decayed_processing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and decayed processing-rate meter values per run."""
    return P.decayed_rates(_progress(spark, folder), "processed_rows_per_second")


def idle_batch_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of progress reports without input per run."""
    return P.idle_batch_share(_progress(spark, folder))


def falling_behind_batches(spark: SparkSession, folder: str) -> DataFrame:
    """How often batches processed slower than rows arrived, per run."""
    return P.falling_behind(_progress(spark, folder))


def phase_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each phase's share of whole-trigger time per query."""
    return P.phase_share(_progress(spark, folder))


def hourly_ingest_by_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows ingested per query per hour."""
    return P.hourly_ingest(_progress(spark, folder))


def state_growth_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Peak state rows and memory per query per hour."""
    return P.state_growth_hourly(_progress(spark, folder))


def query_totals_across_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per query, totals pooled over its runs."""
    return P.query_totals(_progress(spark, folder))


def query_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per query and batch ids processed again after a restart."""
    return P.query_restarts(_progress(spark, folder))


def batch_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact whole-trigger duration percentiles per query."""
    return P.trigger_percentiles(_progress(spark, folder))


def batch_duration_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched whole-trigger duration percentiles per query."""
    return P.trigger_percentiles(_progress(spark, folder), approx=True)


def watermark_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each run's watermark trails its newest event time."""
    return P.watermark_lag(_progress(spark, folder))


def duplicate_progress_records(spark: SparkSession, folder: str) -> DataFrame:
    """Progress records written more than once."""
    return P.duplicate_records(_progress(spark, folder))


def source_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Batches that do not start where the query's previous batch ended."""
    return P.source_offset_gaps(_progress(spark, folder))


def slowest_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The five slowest batches of each query."""
    return P.slowest_batches(_progress(spark, folder), k=5)


def app_pooled_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per application, counters pooled over all its queries and runs."""
    return P.app_pooled_totals(_progress(spark, folder), _queries(spark, folder))


def query_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One health row per streaming query: volume, idle share, trigger times, lag and state."""
    return P.query_health_summary(_progress(spark, folder))


# Name of the metric source the health metrics are registered under.
SOURCE_NAME = "Tally"


def progress_metric_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Each application's health metrics as dotted-name metric samples."""
    return P.metric_samples(_progress(spark, folder), _queries(spark, folder), SOURCE_NAME)


def progress_metric_export(spark: SparkSession, folder: str) -> DataFrame:
    """A table of health metrics per application as labelled series, after the ordered relabel rules."""
    samples = progress_metric_samples(spark, folder)
    rules = load_rules(read_table(spark, folder, "relabel_rules"))
    series = relabel_metrics(samples.selectExpr("CAST(NULL AS TIMESTAMP) AS scraped_at",
                                                "CAST(NULL AS STRING) AS instance", "*"), rules)
    return written(series.select("app_id", "metric", "type", "value"), "progress-series")


def stream_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of over an hour in which a query reported nothing."""
    return reports.outages(_progress(spark, folder))


def batch_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed cost of a batch and cost per thousand input rows of each query."""
    return reports.batch_costs(_progress(spark, folder))


def phase_duration_history(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of every trigger phase per query and day, from a table of hourly summaries."""
    hours = written(hourly_phases(_progress(spark, folder)), "phase-hours")
    return phase_percentiles(hours, utc_day(F.col("hour")).alias("day"))


def batch_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch beside the other batches in progress and the driver's heap, to explain slow ones."""
    series = relabel_metrics(read_table(spark, folder, "metric_samples"), load_rules(read_table(spark, folder, "relabel_rules")))
    return batch_load(_progress(spark, folder), _queries(spark, folder), series)
