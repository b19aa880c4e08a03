"""Ordered operations (running totals, previous row, top-k) that stay distributed
when one group holds most of the rows.

A plain window partitioned by the group key sorts the whole group in one task.
These helpers split each group into buckets of a column that grows with the
order (for example ``batch_id`` divided by a width): the per-bucket work is
done in parallel and only one small row per bucket crosses buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_scan_bucket"


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_r_{k}" for k in keys])


def running_sums(df: DataFrame, partition: Sequence[str], order: Sequence[str],
                 values: dict[str, Column], bucket: Column) -> DataFrame:
    """Add, per ``values`` entry, the running sum over the partition in ``order``.

    The frame is "all rows before this one or tied with it on every order
    column", the SQL default for an ordered window. ``bucket`` must never
    decrease along ``order`` (a coarsening of the first order column).
    Nulls add 0.
    """
    partition = list(partition)
    names = list(values)
    b = df.withColumn(BUCKET, bucket)
    per_bucket = b.groupBy(*partition, BUCKET).agg(
        *[F.sum(F.coalesce(values[n], F.lit(0))).alias(f"_b_{n}") for n in names])
    before = Window.partitionBy(*partition).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        *partition, BUCKET,
        *[F.coalesce(F.sum(f"_b_{n}").over(before), F.lit(0)).alias(f"_p_{n}") for n in names])
    inside = Window.partitionBy(*partition, BUCKET).orderBy(*order)
    local = b.select(*b.columns,
                     *[F.sum(F.coalesce(values[n], F.lit(0))).over(inside).alias(f"_l_{n}") for n in names])
    joined = null_safe_join(local, prefix, partition + [BUCKET])
    return joined.select(*df.columns, *[(F.col(f"_p_{n}") + F.col(f"_l_{n}")).alias(n) for n in names])


def running_max(df: DataFrame, partition: Sequence[str], order: Sequence[str], name: str, value: Column,
                bucket: Column) -> DataFrame:
    """Add ``name``: the greatest ``value`` so far, in the frame of :func:`running_sums`. Nulls are passed over."""
    partition = list(partition)
    b = df.withColumn(BUCKET, bucket).withColumn("_value", value)
    before = Window.partitionBy(*partition).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = (b.groupBy(*partition, BUCKET).agg(F.max("_value").alias("_most"))
              .select(*partition, BUCKET, F.max("_most").over(before).alias("_before")))
    inside = Window.partitionBy(*partition, BUCKET).orderBy(*order)
    local = b.withColumn("_here", F.max("_value").over(inside))
    return null_safe_join(local, prefix, partition + [BUCKET]).select(*df.columns, F.greatest("_here", "_before").alias(name))


def exact_percentiles(df: DataFrame, by: Sequence[str], value: str, quantiles: dict[str, float],
                      bucket: Column) -> DataFrame:
    """Per group, the named quantiles of a column, interpolated between the closest ranks.

    Equal values are counted first, and ranks are running sums over the counts. So
    no task holds all values of a group. ``bucket`` must never decrease along the
    values. Nulls are left out; a group without values gets no row.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_sums(counts, by, [value], {"_upto": F.col("_n")}, bucket)
    totals = counts.groupBy(*by).agg(F.sum("_n").alias("_all"))
    placed = null_safe_join(ranked, totals, by)
    place = {name: F.lit(q) * (F.col("_all") - 1) for name, q in quantiles.items()}

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_n")), F.col(value)))

    found = placed.groupBy(*by).agg(F.max("_all").alias("_all"), *[
        c for name, p in place.items() for c in (at(F.floor(p)).alias(f"_low_{name}"), at(F.ceil(p)).alias(f"_high_{name}"))])
    return found.select(*by, *[(F.col(f"_low_{name}") + (F.col(f"_high_{name}") - F.col(f"_low_{name}")) * (p - F.floor(p)))
                               .alias(name) for name, p in place.items()])


def previous_in_order(df: DataFrame, partition: Sequence[str], order: str,
                      values: Sequence[str], bucket: Column) -> DataFrame:
    """Add ``prev_<v>`` columns: the values of the row before, in ``order``, per partition.

    Rows must be unique per (partition, order). ``bucket`` must never decrease
    along ``order``.
    """
    partition = list(partition)
    values = list(values)
    b = df.withColumn(BUCKET, bucket)
    last_of_bucket = b.groupBy(*partition, BUCKET).agg(
        F.max(F.struct(F.col(order).alias("o"), *[F.col(v) for v in values])).alias("_last"))
    over_buckets = Window.partitionBy(*partition).orderBy(BUCKET)
    prev_bucket = last_of_bucket.select(*partition, BUCKET,
                                        F.lag("_last").over(over_buckets).alias("_prev_bucket"))
    inside = Window.partitionBy(*partition, BUCKET).orderBy(order)
    local = b.select(*b.columns,
                     F.lag(F.struct(F.col(order).alias("o"), *[F.col(v) for v in values]))
                     .over(inside).alias("_prev_local"))
    joined = null_safe_join(local, prev_bucket, partition + [BUCKET])
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_bucket"))
    return joined.select(*df.columns, prev["o"].alias(f"prev_{order}"),
                         *[prev[v].alias(f"prev_{v}") for v in values])


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
          rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows per partition in ``order`` (a total order), with their rank.

    Spark keeps only the first ``k`` of each task before it brings a partition
    together, so a hot partition is never sorted whole.
    """
    ranked = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(ranked)).where(F.col(rank_name) <= k)
