"""Round trip: run the windowed count, record its progress, then analyse it."""

import json
import os
import subprocess
import sys

from streamtally.operators.progress import flatten_progress, input_rows, metric_samples
from streamtally.operators.relabel import load_rules, relabel_metrics
from streamtally.sources.progress_log import read_event_log, read_progress, record_progress
from streamtally.streaming.jobs import file_time, start_window_counts
from tests.conftest import data_dir


def test_progress_of_a_real_stream(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    rows = 0
    for i in range(4):
        # Made-up postal records, one file per minute of arrival.
        lines = [json.dumps({"RecordNumber": j, "Zipcode": str(700 + j % 3)}) for j in range(5 + i)]
        path = landing / f"part-{i}.json"
        path.write_text("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
        rows += len(lines)
    query = start_window_counts(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "ck"),
                                clock=file_time(), trigger="available_now", max_files_per_trigger=1)
    log = str(tmp_path / "progress")
    written = record_progress(query, log, poll_seconds=0.5)
    assert written >= 4
    progress = read_progress(spark, log)
    flat = flatten_progress(progress).collect()
    assert all(r.query_id == str(query.id) for r in flat)
    assert sum(r.num_input_rows for r in flat) == rows
    total = input_rows(progress, by=()).collect()[0]
    assert total.input_rows == rows
    apps = spark.createDataFrame([(str(query.id), "app1")], "query_id string, app_id string")
    samples = metric_samples(progress, apps, "Tally")
    assert samples.count() == 20
    rules = load_rules(spark.read.parquet(os.path.join(data_dir(), "sf0.001", "relabel_rules.parquet")))
    stamped = samples.selectExpr("CAST(NULL AS TIMESTAMP) AS scraped_at", "'driver' AS instance", "*")
    series = relabel_metrics(stamped, rules).collect()
    assert len(series) == 20 and {s.app_id for s in series} == {"app1"}
    counters = {s.metric: s.value for s in series}
    assert counters["spark_driver_tally_num_input_rows_count"] == rows


LOGGED_STREAM = """
import sys
from pyspark.sql import SparkSession
folder = sys.argv[1]
settings = {"spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.compress": "false",
            "spark.eventLog.dir": f"file://{folder}/events", "spark.sql.streaming.numRecentProgressUpdates": "2"}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
spark.range(50).repartition(5).write.parquet(f"{folder}/in")
stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
query = (stream.writeStream.format("noop").option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
query.awaitTermination()
assert len(query.recentProgress) < 5
spark.stop()
"""


def test_event_log_has_every_report_once(spark, tmp_path):
    (tmp_path / "events").mkdir()
    subprocess.run([sys.executable, "-c", LOGGED_STREAM, str(tmp_path)], check=True, timeout=300)
    reports = flatten_progress(read_event_log(spark, str(tmp_path / "events"))).where("num_input_rows > 0").collect()
    assert sorted(r.batch_id for r in reports) == [0, 1, 2, 3, 4]
    assert sum(r.num_input_rows for r in reports) == 50
    assert all(r.processed_rows_per_second > 0 and r.trigger_execution_ms > 0 for r in reports)
