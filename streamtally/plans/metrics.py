"""Analyses of scraped metric samples (``metric_samples``) under the ordered
relabel rules (``relabel_rules``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import relabel as R
from streamtally.sources.tables import read_table, written


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_samples")


def _rules(spark: SparkSession, folder: str) -> list[R.Rule]:
    return R.load_rules(read_table(spark, folder, "relabel_rules"))


def relabeled(spark: SparkSession, folder: str) -> DataFrame:
    """Samples as typed, labelled series; unmatched samples drop."""
    return R.relabel_metrics(_samples(spark, folder), _rules(spark, folder))


def relabel_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Samples as typed, labelled series; unmatched samples drop."""
    return relabeled(spark, folder)


def classify_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample with its first matching rule and metric type."""
    out = R.classify_metrics(_samples(spark, folder), _rules(spark, folder))
    return out.select("scraped_at", "instance", "name", "attribute", "value",
                      out["rule_order"].cast("int").alias("rule_order"), "metric_type")


def normalize_metric_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw name and its safe lower-case form."""
    return R.normalized_names(_samples(spark, folder))


def unmatched_metric_names(spark: SparkSession, folder: str) -> DataFrame:
    """Samples no rule accepts, per name and attribute."""
    return R.unmatched_names(_samples(spark, folder), _rules(spark, folder))


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Samples and distinct names won by each rule."""
    table = read_table(spark, folder, "relabel_rules")
    return R.rule_hits(_samples(spark, folder), table, R.load_rules(table))


def series_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labelled series per exported metric."""
    return R.series_cardinality(relabeled(spark, folder))


def series_cardinality_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched distinct labelled series per exported metric."""
    return R.series_cardinality(relabeled(spark, folder), approx=True)


def latest_series_values(spark: SparkSession, folder: str) -> DataFrame:
    """The latest value of every labelled series per instance."""
    return R.latest_values(relabeled(spark, folder))


def executor_heap_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Peak used heap per application executor."""
    return R.executor_heap_peaks(relabeled(spark, folder))


def relabel_with_default_rules(spark: SparkSession, folder: str, source: str = "Tally", prefix: str = "tally") -> DataFrame:
    """Samples as labelled series by the built-in rules, without a rule table."""
    return R.relabel_metrics(_samples(spark, folder), R.default_rules(source, prefix))


def metric_history_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """A table of hourly values per labelled series, with the rise of counters across restarts."""
    return written(R.hourly_history(relabeled(spark, folder)), "metric-history")
