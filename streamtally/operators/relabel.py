"""Ordered, regex-based relabelling of dotted metric samples into typed,
labelled series, as a metrics exporter does it.

The rules are configuration (a short, ordered list), so they are read once
and compiled into a single projection: a CASE chain picks the first matching
rule per sample and regex replacement fills its templates. The samples are
never shuffled and no state is kept, so this runs the same on a stream.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.names import normalize_metric_name
from streamtally.functions.time import floor_time
from streamtally.operators.scan import previous_in_order

# Label columns a rule may fill, in output order.
LABELS = ("app_id", "app_name", "query_name", "executor_id")


@dataclass(frozen=True)
class Rule:
    """One relabel rule. ``name_pattern`` must match the whole sample name.

    ``fixed_text``, if known, is a text that every matching name holds.
    """

    rule_order: int
    name_pattern: str
    attribute: str
    name_template: str
    metric_type: str
    labels: tuple[tuple[str, str], ...] = ()
    fixed_text: str = ""


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read a rule table (``rule_order``, ``name_pattern``, ``attribute``,
    ``name_template``, ``metric_type``, ``labels``) in priority order."""
    rows = rules.collect()
    out = [Rule(r["rule_order"], r["name_pattern"], r["attribute"], r["name_template"],
                r["metric_type"], tuple((lab["label"], lab["template"]) for lab in (r["labels"] or [])))
           for r in rows]
    return sorted(out, key=lambda r: r.rule_order)


# Rules for a driver-wide metrics source: sample name, attribute, exported name
# behind "spark_", type. Braces hold any text; {n} digits and {s} text that does
# not end in "Second". {source} and {prefix} are filled in by the user.
DEFAULT_RULES = """
master.{m} Value master_{m} untyped
worker.{m} Value worker_{m} untyped
{a}.driver.{c}.{m} Value driver_{c}_{m} gauge
{a}.driver.DAGScheduler.{m} Count driver_DAGScheduler_{m}_count counter
{a}.driver.HiveExternalCatalog.{m} Count driver_HiveExternalCatalog_{m}_total counter
{a}.driver.CodeGenerator.{m} Count driver_CodeGenerator_{m}_count counter
{a}.driver.LiveListenerBus.{m} Count driver_LiveListenerBus_{m}_count counter
{a}.driver.LiveListenerBus.{m} Value driver_LiveListenerBus_{m} gauge
{a}.driver.{j}.StreamingMetrics.streaming.{m} Value driver_streaming_{m} untyped
{a}.driver.spark.streaming.{q}.{m} Value driver_structured_streaming_{m} untyped
{a}.{e}.executor.{m} Value executor_{m} gauge
{a}.{e}.executor.{m} Count executor_{m}_total counter
{a}.{n}.{d}.{m} Value executor_{d}_{m} gauge
{a}.{n}.HiveExternalCatalog.{m} Count executor_HiveExternalCatalog_{m}_count counter
{a}.{n}.CodeGenerator.{m} Count executor_CodeGenerator_{m}_count counter
{a}.driver.{source}.{s} Count driver_{prefix}_{s}_count counter
{a}.driver.{source}.{m}PerSecond Count driver_{prefix}_{m}_per_second_rate gauge
{a}.driver.{source}.{m} Value driver_{prefix}_{m}_meter gauge
{a}.driver.{source}.{m} Max driver_{prefix}_{m}_time_ms gauge
"""
_PARTS = {"n": r"(\d+)", "s": r"(.*)(?<!Second)", "c": "(DAGScheduler|BlockManager|jvm)",
          "d": "(jvm|NettyBlockTransfer)"}
_PART_LABELS = {"a": "app_id", "j": "app_name", "q": "query_name", "e": "executor_id", "n": "executor_id"}


def default_rules(source: str, prefix: str) -> list[Rule]:
    """Built-in rules for samples of the metrics source ``source``, exported under ``prefix``."""
    rules = []
    for order, line in enumerate(DEFAULT_RULES.strip().splitlines(), 1):
        name, attribute, metric, kind = line.split()
        parts = [p for p in re.findall(r"{(\w+)}", name) if p != "source"]
        groups = {p: f"${i}" for i, p in enumerate(parts, 1)}
        # With (?s), a dot is any character. The class [\s\S] is too, but Java matches it several times slower.
        pattern = "(?s)" + name.replace(".", r"\.").format(
            source=re.escape(source), **{p: _PARTS.get(p, "(.*)") for p in parts})
        fixed = max(re.split(r"{(?!source})\w+}", name), key=len).replace("{source}", source)
        rules.append(Rule(order, pattern, attribute, "spark_" + metric.format(prefix=prefix, **groups), kind,
                          tuple((_PART_LABELS[p], groups[p]) for p in parts if p in _PART_LABELS), fixed))
    return rules


def _whole(pattern: str) -> str:
    # Anchor at both ends; \z also refuses a trailing line break.
    return f"^(?:{pattern})\\z"


def _replacement(template: str) -> str:
    """A $n template as a Java replacement string: only $<digits> refers to a group."""
    escaped = template.replace("\\", "\\\\")
    return re.sub(r"\$(?!\d)", r"\\$", escaped)


def _matches(rule: Rule, name: Column, attribute: Column) -> Column:
    accepts = name.rlike(_whole(rule.name_pattern))
    # Looking for a text is far cheaper than a pattern that tries every way to divide the name.
    return (attribute == F.lit(rule.attribute)) & (name.contains(rule.fixed_text) & accepts if rule.fixed_text else accepts)


def _fill(rule: Rule, name: Column, template: str) -> Column:
    return F.regexp_replace(name, _whole(rule.name_pattern), _replacement(template))


def rule_for(rules: list[Rule], name: Column, attribute: Column) -> Column:
    """The ``rule_order`` of the first matching rule, null when none matches."""
    return _first_match(rules, name, attribute, lambda r: F.lit(r.rule_order))


def _first_match(rules: list[Rule], name: Column, attribute: Column, result) -> Column:
    """CASE over the rules in order: ``result(rule)`` of the first that matches, else null.

    Only the winning rule's result is computed, and rules after it are not tried.
    """
    if not rules:
        return F.lit(None)
    first, *rest = rules
    expr = F.when(_matches(first, name, attribute), result(first))
    for r in rest:
        expr = expr.when(_matches(r, name, attribute), result(r))
    return expr


def _apply(samples: DataFrame, keep: list[str], winner: Column) -> DataFrame:
    """Keep samples with a winning rule, adding its fields; the rule chain runs once per sample.

    The winner is produced inside a generator that emits zero or one row, so
    the optimizer cannot copy the rule chain into a separate filter.
    """
    one = F.filter(F.array(winner), lambda w: w.isNotNull())
    return samples.select(*keep, F.inline(one))


def assign_rules(samples: DataFrame, rules: list[Rule]) -> DataFrame:
    """All samples with ``rule_order`` of the first matching rule (null when unmatched)."""
    return samples.withColumn("rule_order", rule_for(rules, F.col("name"), F.col("attribute")))


def classify_metrics(samples: DataFrame, rules: list[Rule]) -> DataFrame:
    """Each matched sample with its first matching rule and metric type; others drop."""
    winner = _first_match(rules, F.col("name"), F.col("attribute"), lambda r: F.struct(
        F.lit(r.rule_order).alias("rule_order"), F.lit(r.metric_type).alias("metric_type")))
    return _apply(samples, samples.columns, winner)


def relabel_metrics(samples: DataFrame, rules: list[Rule], keep: tuple[str, ...] = ()) -> DataFrame:
    """Matched samples as labelled series: ``metric``, ``type``, the four labels and ``value``.

    The output name is the filled template, normalised; labels keep their case
    and are null when the winning rule does not set them.
    """
    name = F.col("name")

    def series(r: Rule) -> Column:
        labels = dict(r.labels)
        return F.struct(
            normalize_metric_name(_fill(r, name, r.name_template)).alias("metric"),
            F.lit(r.metric_type).alias("type"),
            *[(_fill(r, name, labels[lab]) if lab in labels else F.lit(None).cast("string")).alias(lab)
              for lab in LABELS])

    winner = _first_match(rules, name, F.col("attribute"), series)
    out = _apply(samples, [*keep, "scraped_at", "instance", "value"], winner)
    return out.select(*keep, "scraped_at", "instance", "metric", "type", *LABELS, "value")


def unmatched_names(samples: DataFrame, rules: list[Rule]) -> DataFrame:
    """Samples no rule accepts, per (name, attribute): count and first/last scrape."""
    left = assign_rules(samples, rules).where(F.col("rule_order").isNull())
    return left.groupBy("name", "attribute").agg(
        F.count(F.lit(1)).alias("samples"), F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"))


def rule_hits(samples: DataFrame, rules_table: DataFrame, rules: list[Rule]) -> DataFrame:
    """Samples and distinct names won by each rule, including rules that win nothing."""
    won = classify_metrics(samples, rules).groupBy("rule_order").agg(
        F.count(F.lit(1)).alias("samples"), F.count_distinct("name").alias("names"))
    zero = F.lit(0).cast("long")
    return (rules_table.select("rule_order").join(won, "rule_order", "left")
            .select("rule_order", F.coalesce("samples", zero).alias("samples"),
                    F.coalesce("names", zero).alias("names")))


def _series_key() -> Column:
    return F.struct(*[F.col(lab) for lab in LABELS])


def series_cardinality(series: DataFrame, approx: bool = False, lg_k: int = 14) -> DataFrame:
    """Distinct label sets per exported metric (a null label equals another null).

    ``approx`` uses an HLL sketch (relative error about 1% at ``lg_k`` 14)
    whose small-cardinality mode is exact.
    """
    if not approx:
        return series.groupBy("metric").agg(F.count_distinct(_series_key()).alias("series"),
                                            F.count(F.lit(1)).alias("samples"))
    key = F.to_json(_series_key(), {"ignoreNullFields": "false"})
    return series.groupBy("metric").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("series_est"),
        F.count(F.lit(1)).alias("samples"))


def latest_values(series: DataFrame) -> DataFrame:
    """Latest scraped value of each series per instance.

    Among values scraped at the latest time the greatest wins, NaN above any
    number and null below.
    """
    keys = ["metric", *LABELS, "instance"]
    last = F.max(F.struct(F.col("scraped_at").alias("t"), F.col("value").alias("v")))
    return (series.groupBy(*keys).agg(last.alias("_last"))
            .select(*keys, F.col("_last.t").alias("last_scraped_at"), F.col("_last.v").alias("value")))


def hourly_history(series: DataFrame) -> DataFrame:
    """Hourly summary of each labelled series, with how far counters rose.

    A counter that falls has restarted from zero. Values that are not finite, and
    negative counters, are left out. Values scraped at one time count once, as their greatest.
    """
    key = ["metric", "type", *LABELS, "instance"]
    counter, v = F.col("type") == "counter", F.col("value")
    usable = (F.abs(v) < float("inf")) & (~counter | (v >= 0))
    scrapes = series.where(usable).groupBy(*key, "scraped_at").agg(F.max("value").alias("value"))
    hour = floor_time(F.col("scraped_at"), 3600)
    steps = previous_in_order(scrapes, key, "scraped_at", ["value"], hour)
    rise = (F.when(F.col("prev_value").isNull(), 0.0).when(v < F.col("prev_value"), v).otherwise(v - F.col("prev_value")))
    return steps.groupBy(*key, hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("scrapes"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.max_by("value", "scraped_at").alias("last_value"),
        F.sum(F.when(counter, rise)).alias("increase"))


def executor_heap_peaks(series: DataFrame, metric: str = "spark_executor_jvm_heap_used") -> DataFrame:
    """Peak of one executor series per (application, executor); null and NaN ignored."""
    v = F.col("value")
    return (series.where(F.col("metric") == F.lit(metric))
            .groupBy("app_id", "executor_id")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.max(F.when(~F.isnan(v), v)).alias("peak")))


def normalized_names(samples: DataFrame) -> DataFrame:
    """Every distinct raw name and its normalised form."""
    return samples.select("name").distinct().select("name", normalize_metric_name(F.col("name")).alias("normalized"))


__all__ = [
    "LABELS", "Rule", "load_rules", "default_rules", "hourly_history", "rule_for", "assign_rules", "classify_metrics",
    "relabel_metrics", "unmatched_names", "rule_hits", "series_cardinality", "latest_values",
    "executor_heap_peaks", "normalized_names",
]
