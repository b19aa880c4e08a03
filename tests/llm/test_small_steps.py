"""What the corpus operations ask of a cluster besides their results: few Python workers and few files."""

import numpy as np
from pyspark.sql import functions as F

from streamtally.llm.common import flagged, folded, maybe_in
from streamtally.llm.components import connected_components
from streamtally.session import setting


def test_membership_is_tested_without_python(spark):
    ids = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"))
    keys = ids.where("doc_id % 100 = 3 or doc_id is null")
    found = ids.where(maybe_in(ids, "doc_id", keys))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("doc_id % 100 = 3 or doc_id is null").count() == keys.count() == 201
    assert found.count() < 1000


def test_few_keys_make_a_small_bitmap():
    flags = np.zeros(1 << 10, np.uint64)
    keys = np.array([5, 70, 40_000, 65_535], np.uint64)
    np.bitwise_or.at(flags, keys >> np.uint64(6), np.uint64(1) << (keys & np.uint64(63)))
    small = folded(flags)
    assert len(small) <= 8
    assert flagged(small, keys).all() and not flagged(small, np.array([6, 71], np.uint64)).any()


def test_small_graph_is_written_to_few_files(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (9, 8), (5, 5), (3, 7)], "a long, b long")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        roots = connected_components(edges)
    assert sorted(map(tuple, roots.collect())) == [(1, 1), (2, 1), (3, 1), (7, 1), (8, 8), (9, 8)]
    assert len(roots.inputFiles()) == 1
