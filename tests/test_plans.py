"""Physical plan shape: pruned scans, one exchange for a windowed count, no
shuffle in relabelling, and no per-row Python in the JVM-only operators."""

import os

import pytest

from streamtally.operators.relabel import load_rules, relabel_metrics
from streamtally.plans import progress, records
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.01")


def test_window_count_reads_two_columns_and_shuffles_once(spark, folder):
    df = records.zip_window_counts_replay(spark, folder)
    text = _formatted(df)
    assert "ReadSchema: struct<listed_at:timestamp,Zipcode:string>" in text
    assert _plan(df).count("hashpartitioning") == 1
    assert "Python" not in _plan(df)


def test_whole_history_count_reads_only_the_key(spark, folder):
    text = _formatted(records.zip_counts(spark, folder))
    assert "ReadSchema: struct<Zipcode:string>" in text


def test_relabel_is_a_single_projection(spark, folder):
    rules = load_rules(spark.read.parquet(f"{folder}/relabel_rules.parquet"))
    samples = spark.read.parquet(f"{folder}/metric_samples.parquet")
    plan = _plan(relabel_metrics(samples, rules))
    assert "Exchange" not in plan and "Python" not in plan


def test_progress_metrics_stay_in_the_jvm(spark, folder):
    for name in ("input_rows_running", "phase_durations_running", "event_time_summary", "state_usage",
                 "decayed_rates", "slowest_batches", "source_offset_gaps"):
        plan = _plan(getattr(progress, name)(spark, folder))
        assert "Python" not in plan, name


def test_decoding_sends_only_flagged_lines_to_python(spark, folder):
    text = _formatted(records.decode_zip_lines(spark, folder))
    nodes = [line for line in text.splitlines() if line.startswith("(")]
    python_at = [i for i, n in enumerate(nodes) if "ArrowEvalPython" in n]
    assert len(python_at) == 1
    branch = nodes[:python_at[0]]
    last_scan = max(i for i, n in enumerate(branch) if "Scan" in n)
    assert any("Filter" in n for n in branch[last_scan:])


def test_replay_pushes_the_watermark_into_the_scan(spark, folder):
    text = _formatted(records.zip_window_counts_replay(spark, folder))
    assert "PushedFilters: [IsNotNull(listed_at), LessThan(listed_at," in text
