"""Progress analytics on small made-up progress records covering each damaged
case, and sketched percentiles checked against exact ranks."""

import math
import os
from collections import defaultdict

import pytest

from streamtally.functions.time import parse_instant
from streamtally.operators import progress as P
from streamtally.plans import progress as plans
from streamtally.schemas import PROGRESS_SCHEMA
from tests.conftest import data_dir


def record(batch, rows, run="r1", qid="q1", ts="2026-03-02T10:00:00.000Z", rate_in=1.0, rate_pr=2.0,
           durations=None, event=None, state=None, start=None, end=None):
    durations = {"addBatch": 10, "getBatch": 1, "getOffset": 5, "queryPlanning": 3, "walCommit": 2,
                 "triggerExecution": 30} if durations is None else durations
    return (qid, run, None, ts, batch, rows, rate_in, rate_pr, durations, event,
            [] if state is None else state,
            [("src", start, end, rows, rate_pr)], ("sink", -1))


def state(total, updated=1, memory=100):
    return (total, updated, memory, {"k": 1})


# Made-up progress records: an offset under either name, an idle report,
# rates absent/NaN/fractional, damaged event times, and missing state.
RECORDS = [
    record(0, 5, ts="2026-03-02T10:00:00.000Z", rate_in=0.9,
           event={"avg": "2020-05-12T17:47:00.615Z", "max": "2020-05-12T17:47:01.000Z",
                  "min": "2020-05-12T17:46:00.000Z", "watermark": "1970-01-01T00:00:00.000Z"},
           state=[state(10), state(99)]),
    record(1, 0, ts="2026-03-02T10:01:00.000Z", durations={"latestOffset": 4, "triggerExecution": 5}),
    record(1, 7, ts="2026-03-02T10:02:00.000Z", rate_in=float("nan"), rate_pr=None,
           durations={"addBatch": 20, "getBatch": 2, "latestOffset": 6, "queryPlanning": 1,
                      "walCommit": 1, "triggerExecution": 40},
           event={"avg": "not a time", "max": "2020-05-12T17:50:00.000Z"}, state=[state(12)]),
    record(2, 3, ts="2026-03-02T10:03:00.000Z", rate_in=None, state=None),
    record(0, 4, run="r2", ts="2026-03-02T11:00:00.000Z", rate_in=3.7),
]


@pytest.fixture(scope="module")
def progress(spark):
    return spark.createDataFrame(RECORDS, PROGRESS_SCHEMA)


def test_flatten_reads_both_offset_names_and_damaged_fields(progress):
    rows = P.flatten_progress(progress).orderBy("run_id", "batch_id", "num_input_rows").collect()
    by = {(r.run_id, r.batch_id, r.num_input_rows): r for r in rows}
    assert by[("r1", 0, 5)].offset_ms == 5
    assert by[("r1", 1, 7)].offset_ms == 6
    assert by[("r1", 1, 0)].add_batch_ms is None
    assert by[("r1", 2, 3)].state_rows_total is None
    assert by[("r1", 0, 5)].state_rows_total == 10


def test_active_batches_drop_idle_reports(progress):
    rows = P.active_batches(progress).collect()
    assert len(rows) == 4 and all(r.num_input_rows > 0 for r in rows)


def test_event_time_marks(progress):
    rows = {(r.run_id, r.batch_id): r for r in P.event_time_marks(progress).collect()}
    assert rows[("r1", 0)].avg_ms == 1589305620615
    assert rows[("r1", 0)].watermark_ms == 0
    assert rows[("r1", 1)].avg_ms is None and rows[("r1", 1)].max_ms == 1589305800000
    assert rows[("r1", 2)].max_ms is None


def test_metric_gaps_count_each_family(progress):
    r = {x.run_id: x for x in P.metric_gaps(progress).collect()}["r1"]
    assert (r.active, r.no_input_rate, r.no_processed_rate, r.no_durations, r.no_event_time, r.no_state) \
        == (3, 2, 1, 0, 2, 1)


def test_rates_truncate_and_latest(progress):
    r = {x.run_id: x for x in P.rate_summary(progress).collect()}
    assert r["r1"].rate_sum == 0 and r["r1"].rate_mean == pytest.approx(0.9)
    assert r["r1"].rate_latest is None
    assert r["r2"].rate_sum == 3


def test_state_first_operator_and_all_operators(progress):
    s = {x.run_id: x for x in P.state_usage(progress).collect()}["r1"]
    assert (s.sum_rows_total, s.peak_rows_total, s.latest_rows_total) == (22, 12, 12)
    ops = {(x.run_id, x.operator): x for x in P.state_usage_by_operator(progress).collect()}
    assert ops[("r1", 1)].sum_rows_total == 99 and ops[("r1", 0)].batches == 2
    assert ("r2", 0) not in ops


def test_runs_stay_separate(progress):
    totals = {(r.query_id, r.run_id): r.input_rows for r in P.input_rows(progress).collect()}
    assert totals == {("q1", "r1"): 15, ("q1", "r2"): 4}


def test_running_counter_shares_value_among_repeats(spark):
    recs = [record(0, 2), record(1, 3), record(1, 3), record(2, 1)]
    rows = sorted((r.batch_id, r.input_rows_cum) for r in
                  P.input_rows(spark.createDataFrame(recs, PROGRESS_SCHEMA), running=True, bucket_width=2).collect())
    assert rows == [(0, 2), (1, 8), (1, 8), (2, 9)]


def test_iso_parsing_is_strict(spark):
    df = spark.createDataFrame([("2026-03-02T01:48:24.845Z",), ("2026-03-0?T01:48:24Z",), ("",), ("NaN",),
                                ("2026-03-02",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_instant(df.t)).collect()]
    assert got[0] is not None and got[1:] == [None] * 5


def _rank_ok(value, values, q):
    n = len(values)
    exact = max(1, math.ceil(q * n))
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == value]
    return any(abs(r - exact) <= slack for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketched_trigger_percentiles_within_rank_bounds(spark, folder):
    path = os.path.join(data_dir(), folder)
    exact = defaultdict(list)
    for r in plans.progress_flatten(spark, path).collect():
        if r.num_input_rows > 0 and r.trigger_execution_ms is not None:
            exact[r.query_id].append(r.trigger_execution_ms)
    got = plans.batch_duration_percentiles_approx(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        vals = exact[r.query_id]
        assert r.n == len(vals) and r.max_ms == max(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, vals, q), (r.query_id, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketched_event_time_summary_within_rank_bounds(spark, folder):
    path = os.path.join(data_dir(), folder)
    exact = {(r.query_id, r.run_id, r.mark): r for r in plans.event_time_summary(spark, path).collect()}
    marks = defaultdict(list)
    for r in plans.event_time_marks(spark, path).collect():
        for m in ("avg", "max", "min", "watermark"):
            v = getattr(r, f"{m}_ms")
            if v is not None:
                marks[(r.query_id, r.run_id, m)].append(float(v))
    got = plans.event_time_summary_approx(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.query_id, r.run_id, r.mark)]
        assert (r.n, r.max_ms, r.min_ms) == (e.n, e.max_ms, e.min_ms)
        vals = marks[(r.query_id, r.run_id, r.mark)]
        if not vals:
            assert r.p50 is None
            continue
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(v, vals, q), (r.query_id, r.mark, q, v)


def test_decayed_rates_pooled_and_as_of(progress):
    from pyspark.sql import functions as F

    pooled = P.decayed_rates(progress, by=()).collect()
    assert len(pooled) == 1 and pooled[0].as_of.hour == 11
    later = P.decayed_rates(progress, as_of=F.lit("2026-03-02T10:02:30Z").try_cast("timestamp")).collect()
    r1 = {r.run_id: r for r in later}["r1"]
    # Marks at 10:00 (0) and 10:02 (0, NaN) are truncated to 0; nothing after 10:02:30 counts.
    assert r1.rate_1m == 0.0 and r1.mean_rate == 0.0
