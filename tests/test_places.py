"""City names, unique records, counter history and built-in relabel rules, on small made-up rows."""

import datetime as dt
import os

from streamtally.operators import relabel as R
from streamtally.operators.places import name_counts
from streamtally.plans import metrics, records
from tests.conftest import data_dir


def test_names_that_differ_by_case_accents_and_blanks_are_one(spark):
    names = ["S\u00e3o Paulo", "sao paulo ", "SA\u0303O PAULO", "sao paulo ", None, None, "", "Stra\u00dfe", "\u00f8re"]
    got = name_counts(spark.createDataFrame([(n,) for n in names], "City string"), "City", "city").collect()
    assert {tuple(r) for r in got} == {("sao paulo", 4, 3, 2), (None, 2, 1, 0), ("", 1, 1, 0), ("strasse", 1, 1, 0),
                                       ("\u00f8re", 1, 1, 0)}


def test_each_clean_record_is_kept_once(spark):
    path = os.path.join(data_dir(), "odd")
    rows, lines = records.clean_zip_ingest(spark, path), records.decode_zip_lines(spark, path).where("NOT corrupt")
    assert rows.agg({"copies": "sum"}).first()[0] == lines.count()
    assert rows.count() == lines.drop("file_name", "line_no", "corrupt").distinct().count()


def test_counter_rise_survives_restarts_and_hours(spark):
    at = lambda minute: dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    values = [(0, 5.0), (20, 9.0), (20, 8.0), (40, float("nan")), (50, -1.0), (70, 12.0), (80, 2.0), (200, 2.5)]
    samples = spark.createDataFrame([(at(m), "i", "m", "counter", None, None, None, None, v) for m, v in values],
                                    "scraped_at timestamp, instance string, metric string, type string, app_id string, "
                                    "app_name string, query_name string, executor_id string, value double")
    got = R.hourly_history(samples).orderBy("hour_start").select(
        "scrapes", "min_value", "max_value", "mean_value", "last_value", "increase").collect()
    assert [tuple(r) for r in got] == [(2, 5.0, 9.0, 7.0, 9.0, 4.0), (2, 2.0, 12.0, 7.0, 2.0, 5.0), (1, 2.5, 2.5, 2.5, 2.5, 0.5)]


def test_built_in_rules_label_each_kind_of_sample(spark):
    names = [("master.workers", "Value"), ("app.driver.jvm.heap.used", "Value"), ("app.7.jvm.heap", "Value"),
             ("app.driver.My.src.rows", "Count"), ("app.driver.My.src.rowsPerSecond", "Count"), ("app.x.jvm.heap", "Value"),
             ("app.driver.spark.streaming.zips.latency", "Value"), ("app.3.executor.runTime", "Count")]
    samples = spark.createDataFrame([(None, None, n, a, 1.0) for n, a in names],
                                    "scraped_at timestamp, instance string, name string, attribute string, value double")
    got = R.relabel_metrics(samples, R.default_rules("My.src", "mine")).select("metric", "type", *R.LABELS).collect()
    assert {tuple(r) for r in got} == {
        ("spark_master_workers", "untyped", None, None, None, None),
        ("spark_driver_jvm_heap_used", "gauge", "app", None, None, None),
        ("spark_executor_jvm_heap", "gauge", "app", None, None, "7"),
        ("spark_driver_mine_rows_count", "counter", "app", None, None, None),
        ("spark_driver_mine_rows_per_second_rate", "gauge", "app", None, None, None),
        ("spark_driver_structured_streaming_latency", "untyped", "app", None, "zips", None),
        ("spark_executor_runtime_total", "counter", "app", None, None, "3")}


def test_history_and_built_in_rules_read_whole_tables(spark):
    path = os.path.join(data_dir(), "odd")
    assert metrics.metric_history_rollup(spark, path).count() > 0
    assert metrics.relabel_with_default_rules(spark, path).count() > 0
