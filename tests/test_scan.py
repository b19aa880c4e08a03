"""Bucketed ordered operations agree with a direct evaluation on random rows,
including repeated order values, null values and groups spanning many buckets."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.operators.scan import previous_in_order, running_sums, top_k

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40), st.integers(0, 2),
                          st.one_of(st.none(), st.integers(-5, 50))), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, width=st.sampled_from([1, 3, 7, 100]))
def test_running_sums_match_direct(spark, rows, width):
    df = spark.createDataFrame(rows, "g string, o long, t long, v long")
    got = running_sums(df, ["g"], ["o", "t"], {"cum": F.col("v")}, F.floor(F.col("o") / width)).collect()
    want = []
    for g, o, t, v in rows:
        want.append((g, o, t, v, sum(x[3] or 0 for x in rows if x[0] == g and (x[1], x[2]) <= (o, t))))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60), st.text("xyz", max_size=2)),
                     min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1])),
       width=st.sampled_from([1, 4, 100]))
def test_previous_in_order_matches_direct(spark, rows, width):
    df = spark.createDataFrame(rows, "g string, o long, e string")
    got = {(r.g, r.o): (r.prev_o, r.prev_e) for r in
           previous_in_order(df, ["g"], "o", ["e"], F.floor(F.col("o") / width)).collect()}
    for g, o, _ in rows:
        earlier = sorted((x for x in rows if x[0] == g and x[1] < o), key=lambda x: x[1])
        assert got[(g, o)] == ((earlier[-1][1], earlier[-1][2]) if earlier else (None, None))


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30), st.integers(0, 1000)),
                     min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])),
       k=st.integers(1, 6))
def test_top_k_matches_direct(spark, rows, k):
    df = spark.createDataFrame(rows, "g string, id long, t long")
    order = [F.col("t").desc(), F.col("id").asc()]
    got = defaultdict(list)
    for r in top_k(df, ["g"], order, k).collect():
        got[r.g].append((r["rank"], r.id))
    for g in {r[0] for r in rows}:
        best = sorted((x for x in rows if x[0] == g), key=lambda x: (-x[2], x[1]))[:k]
        assert sorted(got[g]) == [(i + 1, x[1]) for i, x in enumerate(best)]
