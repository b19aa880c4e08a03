import datetime as dt
import math
import os

import pytest

from streamtally.plans import metrics, progress
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_overlaps_and_heap(spark, name):
    folder = os.path.join(data_dir(), name)
    apps = {q.query_id: q.app_id for q in spark.read.parquet(f"{folder}/stream_queries.parquet").collect()}
    utc = lambda t: t.astimezone(dt.timezone.utc)
    batches = {}
    for r in spark.read.parquet(f"{folder}/query_progress.parquet").collect():
        ms = (r.durationMs or {}).get("triggerExecution") or 0
        try:
            start = dt.datetime.fromisoformat(r.timestamp)
        except (TypeError, ValueError):
            continue
        if (r.numInputRows or 0) > 0 and ms > 0 and r.id in apps and start.tzinfo:
            batches[r.runId, r.timestamp] = apps[r.id], r.id, ms, start, start + dt.timedelta(milliseconds=ms)
    heap = [(r.app_id, utc(r.scraped_at), r.value) for r in metrics.relabel_metrics(spark, folder)
            .where("metric = 'spark_driver_jvm_heap_used'").collect() if r.value is not None and math.isfinite(r.value)]
    want = {}
    for key, (app, query, ms, start, end) in batches.items():
        others = sum(b[0] == app and b[3] < end and b[4] > start for b in batches.values()) - 1
        want[key] = app, query, ms, others, *max(((t, v) for a, t, v in heap if a == app and t <= end), default=(None, None))
    rows = progress.batch_context(spark, folder).collect()
    got = {(r.run_id, r.timestamp): (r.app_id, r.query_id, r.trigger_ms, r.others, r.heap_at and utc(r.heap_at), r.heap_used)
           for r in rows}
    assert len(rows) == len(got) and got == want
    assert name != "odd" or any(w[3] for w in want.values())
