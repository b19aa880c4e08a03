"""Relabelling checked against a direct evaluation of the ordered rules with
Python's full-match regular expressions, on regular and odd samples, plus
one made-up sample per rule."""

import math
import os
from collections import defaultdict

import pytest

from streamtally.operators.relabel import Rule, default_rules, load_rules, relabel_metrics
from streamtally.plans import metrics
from tests import brute
from tests.compare import same_rows
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _load(spark, folder):
    path = os.path.join(data_dir(), folder)
    samples = [r.asDict() for r in spark.read.parquet(f"{path}/metric_samples.parquet").collect()]
    rules = [r.asDict(recursive=True) for r in spark.read.parquet(f"{path}/relabel_rules.parquet").collect()]
    out = []
    for s in samples:
        hit = brute.relabel(s, rules)
        out.append((s, hit))
    return path, out, rules


LABELS = ("app_id", "app_name", "query_name", "executor_id")


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    return _load(spark, request.param)


def test_classify(spark, case):
    path, pairs, _ = case
    want = [(s["scraped_at"], s["instance"], s["name"], s["attribute"], s["value"], r["rule_order"], r["metric_type"])
            for s, hit in pairs if hit for r in [hit[0]]]
    ok, why = same_rows(metrics.classify_metrics(spark, path).collect(), want)
    assert ok, why


def test_relabel(spark, case):
    path, pairs, _ = case
    want = [(s["scraped_at"], s["instance"], name, r["metric_type"], *[labels.get(k) for k in LABELS], s["value"])
            for s, hit in pairs if hit for r, name, labels in [hit]]
    ok, why = same_rows(metrics.relabel_metrics(spark, path).collect(), want)
    assert ok, why


def test_unmatched(spark, case):
    path, pairs, _ = case
    groups = defaultdict(list)
    for s, hit in pairs:
        if not hit:
            groups[(s["name"], s["attribute"])].append(s["scraped_at"])
    want = [(n, a, len(ts), min(ts), max(ts)) for (n, a), ts in groups.items()]
    ok, why = same_rows(metrics.unmatched_metric_names(spark, path).collect(), want)
    assert ok, why


def test_rule_hits(spark, case):
    path, pairs, rules = case
    hits = {r["rule_order"]: [0, set()] for r in rules}
    for s, hit in pairs:
        if hit:
            hits[hit[0]["rule_order"]][0] += 1
            hits[hit[0]["rule_order"]][1].add(s["name"])
    want = [(o, n, len(names)) for o, (n, names) in hits.items()]
    ok, why = same_rows(metrics.rule_hit_counts(spark, path).collect(), want)
    assert ok, why


def _series(pairs):
    for s, hit in pairs:
        if hit:
            r, name, labels = hit
            yield s, name, tuple(labels.get(k) for k in LABELS)


def test_series_cardinality(spark, case):
    path, pairs, _ = case
    per = defaultdict(lambda: [set(), 0])
    for s, name, key in _series(pairs):
        per[name][0].add(key)
        per[name][1] += 1
    want = [(m, len(keys), n) for m, (keys, n) in per.items()]
    ok, why = same_rows(metrics.series_cardinality(spark, path).collect(), want)
    assert ok, why
    approx = {r.metric: r for r in metrics.series_cardinality_approx(spark, path).collect()}
    for m, (keys, n) in per.items():
        est = approx[m].series_est
        assert approx[m].samples == n
        assert est == len(keys) if len(keys) <= 10 else abs(est - len(keys)) <= 0.05 * len(keys)


def _rank(v):
    if v is None:
        return (0, 0.0)
    if math.isnan(v):
        return (2, 0.0)
    return (1, v)


def test_latest_values_and_heap_peaks(spark, case):
    path, pairs, _ = case
    latest = {}
    heap = defaultdict(list)
    for s, name, key in _series(pairs):
        k = (name, *key, s["instance"])
        cur = latest.get(k)
        if cur is None or (s["scraped_at"], _rank(s["value"])) > (cur[0], _rank(cur[1])):
            latest[k] = (s["scraped_at"], s["value"])
        if name == "spark_executor_jvm_heap_used":
            heap[(key[0], key[3])].append(s["value"])
    want = [(*k, t, v) for k, (t, v) in latest.items()]
    ok, why = same_rows(metrics.latest_series_values(spark, path).collect(), want)
    assert ok, why
    want_heap = []
    for (app, ex), vals in heap.items():
        good = [v for v in vals if v is not None and not math.isnan(v)]
        want_heap.append((app, ex, len(vals), max(good) if good else None))
    ok, why = same_rows(metrics.executor_heap_peaks(spark, path).collect(), want_heap)
    assert ok, why


def test_normalize_is_idempotent_and_case_blind(spark, case):
    path, _, _ = case
    rows = metrics.normalize_metric_names(spark, path).collect()
    for r in rows:
        assert brute.normalize(r.normalized) == r.normalized
        ascii_swapped = "".join(c.swapcase() if c.isascii() else c for c in r.name)
        assert brute.normalize(ascii_swapped) == r.normalized == brute.normalize(r.name)


# Made-up samples, one per default rule, with the expected metric and labels.
RULE_SAMPLES = [
    ("master.apps", "Value", "spark_master_apps", {}),
    ("worker.memFree_MB", "Value", "spark_worker_memfree_mb", {}),
    ("app1.driver.BlockManager.memory.memUsed_MB", "Value", "spark_driver_blockmanager_memory_memused_mb", {"app_id": "app1"}),
    ("app1.driver.DAGScheduler.messageProcessingTime", "Count", "spark_driver_dagscheduler_messageprocessingtime_count", {"app_id": "app1"}),
    ("app1.driver.HiveExternalCatalog.filesDiscovered", "Count", "spark_driver_hiveexternalcatalog_filesdiscovered_total", {"app_id": "app1"}),
    ("app1.driver.CodeGenerator.compilationTime", "Count", "spark_driver_codegenerator_compilationtime_count", {"app_id": "app1"}),
    ("app1.driver.LiveListenerBus.numEventsPosted", "Count", "spark_driver_livelistenerbus_numeventsposted_count", {"app_id": "app1"}),
    ("app1.driver.LiveListenerBus.queue.streams.size", "Value", "spark_driver_livelistenerbus_queue_streams_size", {"app_id": "app1"}),
    ("app1.driver.org.demo.Job.StreamingMetrics.streaming.waitingBatches", "Value", "spark_driver_streaming_waitingbatches", {"app_id": "app1", "app_name": "org.demo.Job"}),
    ("app1.driver.spark.streaming.Q1.processingRate-total", "Value", "spark_driver_structured_streaming_processingrate_total", {"app_id": "app1", "query_name": "Q1"}),
    ("app1.0.executor.threadpool.completeTasks", "Value", "spark_executor_threadpool_completetasks", {"app_id": "app1", "executor_id": "0"}),
    ("app1.driver.executor.cpuTime", "Count", "spark_executor_cputime_total", {"app_id": "app1", "executor_id": "driver"}),
    ("app1.2.jvm.heap.used", "Value", "spark_executor_jvm_heap_used", {"app_id": "app1", "executor_id": "2"}),
    ("app1.2.HiveExternalCatalog.fileCacheHits", "Count", "spark_executor_hiveexternalcatalog_filecachehits_count", {"app_id": "app1", "executor_id": "2"}),
    ("app1.2.CodeGenerator.sourceCodeSize", "Count", "spark_executor_codegenerator_sourcecodesize_count", {"app_id": "app1", "executor_id": "2"}),
    ("app1.driver.Tally.num.Input.Rows", "Count", "spark_driver_tally_num_input_rows_count", {"app_id": "app1"}),
    ("app1.driver.Tally.input.Rows.PerSecond", "Count", "spark_driver_tally_input_rows_per_second_rate", {"app_id": "app1"}),
    ("app1.driver.Tally.queueDepth", "Value", "spark_driver_tally_queuedepth_meter", {"app_id": "app1"}),
    ("app1.driver.Tally.event.Time.Max", "Max", "spark_driver_tally_event_time_max_time_ms", {"app_id": "app1"}),
    ("master.2.jvm.heap.used", "Value", "spark_master_2_jvm_heap_used", {}),
    ("app1.driver.Tally.event.Time.Max", "Mean", None, {}),
    ("app1.x.jvm.heap.used", "Value", None, {}),
]


def test_each_default_rule(spark):
    rules = metrics._rules(spark, os.path.join(data_dir(), "sf0.001"))
    assert all(isinstance(r, Rule) for r in rules)
    rows = [(None, "inst", name, attr, float(i)) for i, (name, attr, _, _) in enumerate(RULE_SAMPLES)]
    df = spark.createDataFrame(rows, "scraped_at timestamp, instance string, name string, attribute string, value double")
    got = {int(r.value): r for r in relabel_metrics(df, rules).collect()}
    for i, (name, _, metric, labels) in enumerate(RULE_SAMPLES):
        if metric is None:
            assert i not in got, name
            continue
        assert got[i].metric == metric, name
        assert {k: getattr(got[i], k) for k in LABELS if getattr(got[i], k) is not None} == labels, name


def test_templates_keep_literal_dollars_and_backslashes(spark):
    # A made-up rule whose template holds a literal dollar sign and backslash.
    rules = [Rule(1, r"(\w+)\.(\w+)", "Value", r"a$b_$2\x", "gauge", (("app_id", "$1"),))]
    df = spark.createDataFrame([(None, "i", "left.right", "Value", 1.0)],
                               "scraped_at timestamp, instance string, name string, attribute string, value double")
    row = relabel_metrics(df, rules).collect()[0]
    assert row.metric == "a_b_right_x" and row.app_id == "left"


def test_built_in_rules_take_any_text(spark):
    # Made-up names with line breaks, empty parts and letters beyond the basic plane; one sample comes twice.
    names = ["a\nb.driver.Tally.x\r\ny", "a.driver.Tally.x\n", ".driver.Tally.", "\u2028.driver.Tally.\U0001f600.PerSecond",
             "master.", "master.x\u0085", "a.driver.driver.jvm.b.driver.jvm.c", "a.b.executor.c.executor.d", "a.7\n.jvm.x", "", "."]
    samples = [(None, "i", n, a, 1.0) for n in [*names, names[0]] for a in ("Value", "Count", "Max", "Mean")]
    odd = [(None, "i", None, "Value", 1.0), (None, "i", "master.x", None, 1.0)]
    rules = default_rules("Tally", "tally")
    table = [{**vars(r), "labels": [{"label": k, "template": v} for k, v in r.labels]} for r in rules]
    hits = [brute.relabel({"name": n, "attribute": a}, table) for _, _, n, a, _ in samples]
    want = [(None, "i", metric, r["metric_type"], *[labels.get(k) for k in LABELS], 1.0) for r, metric, labels in filter(None, hits)]
    df = spark.createDataFrame(samples + odd, "scraped_at timestamp, instance string, name string, attribute string, value double")
    ok, why = same_rows(relabel_metrics(df, rules).collect(), want)
    assert ok, why
    # A class of two opposites takes several times as long as a dot.
    assert not any(r"[\s\S]" in r.name_pattern for r in rules)


def test_built_in_rules_look_for_their_fixed_text_first(spark):
    # A made-up source name that looks like a placeholder.
    rules = default_rules("{m}", "odd")
    df = spark.createDataFrame([(None, "i", "a.driver.{m}.rows", "Count", 1.0), (None, "i", "a.driver.m.rows", "Count", 1.0)],
                               "scraped_at timestamp, instance string, name string, attribute string, value double")
    series = relabel_metrics(df, rules)
    assert [(r.metric, r.app_id) for r in series.collect()] == [("spark_driver_odd_rows_count", "a")]
    assert series._jdf.queryExecution().executedPlan().toString().count("Contains(") >= len(rules)


def test_rule_tables_of_any_size_are_read_in_order(spark):
    # A made-up rule table.
    many = spark.range(3000).selectExpr(
        "CAST(3000 - id AS INT) AS rule_order", "'x' AS name_pattern", "'Value' AS attribute",
        "'x' AS name_template", "'gauge' AS metric_type",
        "CAST(array() AS ARRAY<STRUCT<label: STRING, template: STRING>>) AS labels")
    assert [r.rule_order for r in load_rules(many)] == list(range(1, 3001))
