"""Lasting tables and percentiles that no single task computes."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.operators.history import hourly_phases, phase_percentiles, utc_day
from streamtally.operators.scan import exact_percentiles
from streamtally.plans import progress
from streamtally.session import work_folder
from streamtally.sources.tables import overwrite_parts
from tests.conftest import data_dir

QUANTILES = {"p0": 0.0, "p50": 0.5, "p999": 0.999, "p100": 1.0}


def test_percentiles_by_rank(spark):
    pick = random.Random(4)
    groups = {"many": [pick.randint(-50, 10_000) for _ in range(3000)], "equal": [7] * 500, "one": [3], None: [1, 2]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("many", None), ("empty", None)]
    values = spark.createDataFrame(rows, "g string, v long").repartition(5)
    found = {r[0]: r[1:] for r in exact_percentiles(values, ["g"], "v", QUANTILES, F.floor(F.col("v") / 100)).collect()}
    assert found == {g: pytest.approx(np.quantile(v, list(QUANTILES.values()))) for g, v in groups.items()}


def test_merged_hours_stay_within_the_rank_error(spark):
    pick = random.Random(6)
    # Made-up reports of one query, many more than a sketch keeps.
    rows = [("q", "r", f"2026-03-0{1 + i % 2}T{i % 24:02}:00:00.000Z", i, 5, {"addBatch": int(pick.expovariate(0.001))})
            for i in range(60_000)] + [("q", "r", "not a time", 1, 5, {"addBatch": 1}), ("q", "r", "2026-03-01T00:00:00Z", 1, 0, {"addBatch": 1})]
    folder = os.path.join(data_dir(), "sf0.001")
    like = spark.read.parquet(f"{folder}/query_progress.parquet").drop("id", "runId", "timestamp", "batchId", "numInputRows", "durationMs").limit(1)
    reports = like.join(F.broadcast(spark.createDataFrame(
        rows, "id string, runId string, timestamp string, batchId long, numInputRows long, durationMs map<string, long>")))
    expected = defaultdict(list)
    for _, _, time, _, n, phases in rows:
        if n and time[:4] == "2026":
            expected[time[:10]].append(phases["addBatch"])
    days = phase_percentiles(hourly_phases(reports), utc_day(F.col("hour")).alias("day")).collect()
    assert {str(r.day) for r in days} == set(expected) and {r.phase for r in days} == {"addBatch"}
    for r in days:
        values = np.sort(expected[str(r.day)])
        assert (r.n, r.max_ms) == (len(values), values[-1])
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            assert low <= high and low - 0.02 * r.n <= math.ceil(q * r.n) <= high + 0.02 * r.n


def test_phase_history_covers_every_phase(spark):
    days = progress.phase_duration_history(spark, os.path.join(data_dir(), "odd"))
    assert days.columns == ["query_id", "phase", "day", "n", "max_ms", "p50", "p95", "p99"]
    assert {r[0] for r in days.select("phase").distinct().collect()} == {
        "addBatch", "getBatch", "offset", "queryPlanning", "triggerExecution", "walCommit"}


def test_only_partitions_with_new_rows_are_replaced(spark):
    table = work_folder(spark, "parts")
    write = lambda rows: overwrite_parts(spark.createDataFrame(rows, "v long, day string"), table, ["day"])
    write([(1, "a"), (2, "b")])
    write([(3, "b"), (4, "c")])
    write([(3, "b"), (4, "c")])
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == [(1, "a"), (3, "b"), (4, "c")]
