"""Clustering of vectors around centroids, in exact integer arithmetic.

Of two centroids, the nearer one to a vector shows from the side of their
bisecting plane on which the vector lies. The planes' normals and thresholds are
computed once for all pairs. A vector then meets the centroids in one tournament: each
sign test puts one of two centroids out, a tie the one with the greater number.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import stored
from streamtally.sources.tables import read_table

# Components up to this size keep every product and sum below within 64 bits.
LARGEST = 1 << 26
ROWS = 1 << 14


def integer_vectors(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * value)`` per component."""
    found = np.floor(values.astype(np.float64) * scale)
    if len(found) and np.abs(found).max() > LARGEST:
        raise ValueError(f"a component times {scale} exceeds {LARGEST}: choose a smaller scale")
    return found.astype(np.int64)


def usable_vectors(batches: Iterator, size: int, scale: int) -> Iterator:
    """Arrow batches of (id, vector) as (ids, integer vectors), without vectors of another size or with gaps.

    A vector with a null, infinite or undefined component is left out.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            part = pa.RecordBatch.from_arrays(part.columns, ["id", "vector"]).filter(
                pc.equal(pc.list_value_length(part.column(1)), size))
            values = part.column(1).flatten()
            numbers = pc.fill_null(values.cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False).reshape(-1, size)
            good = np.isfinite(numbers).all(axis=1)
            yield part.column(0).filter(pa.array(good)), integer_vectors(numbers[good], scale)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of each vector's nearest centroid; of equally near ones, the smallest.

    A vector x is nearer to b than to a if ``2(b - a) x > |b|^2 - |a|^2``.
    """
    normals = 2 * (centroids[None] - centroids[:, None])
    squares = (centroids * centroids).sum(axis=1)
    thresholds = squares[None] - squares[:, None]
    best = np.zeros(len(vectors), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("ij,ij->i", vectors, normals[best, rival]) - thresholds[best, rival]
        best[side > 0] = rival
    return best


def first_centroids(vectors: DataFrame, k: int, size: int, scale: int, seed: int) -> np.ndarray:
    """The ``k`` usable vectors whose ids have the smallest hashes with the seed, in that order."""
    limit = F.lit(float("inf"))
    usable = (F.size("embedding") == size) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chosen = vectors.where(usable).orderBy(order, "embedding").limit(k).select("embedding").collect()
    return integer_vectors(np.array([r[0] for r in chosen], np.float64).reshape(-1, size), scale)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays.

    Every task adds up its own vectors, so only sums travel, as many as there are centroids.
    """
    size = centroids.shape[1]

    def sums(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total, count = np.zeros(centroids.shape, object), np.zeros(len(centroids), np.int64)
        for _, found in usable_vectors(batches, size, scale):
            best = nearest(found, centroids)
            total += np.stack([found[best == c].sum(axis=0) for c in range(len(centroids))])
            count += np.bincount(best, minlength=len(centroids))
        cluster, at = np.nonzero(np.repeat(count[:, None] > 0, size, axis=1))
        yield pa.record_batch({"cluster": pa.array(cluster, pa.int32()), "at": pa.array(at, pa.int32()),
                               "total": pa.array([str(total[c, i]) for c, i in zip(cluster, at)], pa.string()),
                               "n": pa.array(count[cluster], pa.int64())})

    added = (vectors.mapInArrow(sums, "cluster int, at int, total string, n long").groupBy("cluster", "at")
             .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for cluster, at, total, n in added.collect():
        moved[cluster, at] = int(total) // n
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` of every usable vector, and the centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns are ignored.
    Components are multiplied by ``scale`` and rounded down; ``distance`` is the
    squared one between the resulting integers. Vectors that are null, of another
    size than ``size`` or have a null or non-finite component get no row. Repeated
    rows count each. With fewer than ``k`` usable vectors each becomes a centroid;
    an empty table gives no rows. Components beyond 2**26 after scaling raise an error.
    """
    pairs = vectors.select("vec_id", "embedding")
    centroids = first_centroids(pairs, k, size, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(pairs, centroids, scale)

    def assign(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for ids, found in usable_vectors(batches, size, scale):
            if len(found):
                best = nearest(found, centroids)
                gap = found - centroids[best]
                yield pa.record_batch({"vec_id": ids, "cluster": pa.array(best, pa.int32()),
                                       "distance": pa.array((gap * gap).sum(axis=1), pa.int64())})

    return pairs.mapInArrow(assign, f"vec_id {pairs.dtypes[0][1]}, cluster int, distance long"), centroids


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and distance, with the spread of its cluster and of all."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    assigned = stored(found, "vector-clusters")
    spread = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = [(c, spread[c], sum(spread.values()), sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
                for c in spread]
    named = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", *named.columns[1:])
