"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.common import stored

# Small graphs are worked on by few tasks: every task of a round writes a file of its own.
EDGES_PER_TASK = 20_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (``a``, ``b``) with the smallest node it is connected to (``node``, ``root``).

    Each round, a node takes the smallest root among its neighbours, then that
    root's own root, so even long chains need few rounds. Labels are written to
    the work folder each round. Minima are taken before rows move, so a hub with
    many neighbours doesn't gather them in one task. ``edges`` is counted first, so it should be a stored table.
    """
    tasks = 1 + 2 * edges.count() // EDGES_PER_TASK
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct().coalesce(tasks), "edges")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                   .select("node", F.least("node", "least").alias("root")).coalesce(tasks), "roots")
    while True:
        near = (both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        closer = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        following = stored(closer.join(above, "root", "left").select(
            "node", "old", F.least("root", F.coalesce("above", "root")).alias("root")).coalesce(tasks), "roots")
        roots = following.select("node", "root")
        if following.where("root <> old").isEmpty():
            return roots
