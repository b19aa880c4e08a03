"""Shards of documents that lie close together in several metadata dimensions.

Each dimension is cut into quantile steps, the steps of a document are a cell
of a grid, and cells are ordered along a Hilbert curve. Runs of that order make
the shards, so a filter on any of the dimensions can skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.common import documents, stored


def text_cuts(df: DataFrame, name: str, shares: list[float]) -> list[str | None]:
    """Per share, the smallest text up to which at least that share of the rows lies; nulls don't count.

    The distinct texts are put in order over many tasks, and their row counts summed up
    within each task and from task to task.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    placed = stored(values.repartitionByRange(parts, "value").withColumn("part", F.spark_partition_id()), "values")
    # One row per task.
    sizes = placed.groupBy("part").agg(F.sum("n").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"),
                          F.sum("size").over(Window.partitionBy(F.lit(0))).alias("all"))
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    ranked = placed.join(F.broadcast(starts), "part").select("value", (up_to / F.col("all")).alias("share"))
    return list(ranked.agg(*[F.min(F.when(F.col("share") >= s, F.col("value"))) for s in shares]).first())


def quantile_steps(df: DataFrame, dimensions: tuple[str, ...], bits: int) -> list[Column]:
    """Per dimension, which of ``2**bits`` steps a row falls in; null is step 0."""
    parts = [i / 2**bits for i in range(1, 2**bits)]
    texts = [d for d in dimensions if isinstance(df.schema[d].dataType, T.StringType)]
    values = {d: F.col(d) if d in texts else F.col(d).cast("double") for d in dimensions}
    cuts = {d: text_cuts(df, d, parts) for d in texts}
    numbers = [d for d in dimensions if d not in texts]
    if numbers:
        cuts |= zip(numbers, df.agg(*[F.percentile_approx(values[d], parts, 10000) for d in numbers]).first())
    return [F.coalesce(sum((F.when(values[d] >= c, 1).otherwise(0) for c in sorted(set(cuts[d] or []) - {None})), F.lit(0)), F.lit(0))
            for d in dimensions]


def hilbert_index(steps: Column, dimensions: int, bits: int) -> Column:
    """Position along the Hilbert curve of a cell, given as an array of its steps.

    The steps are turned into the curve's transposed index level by level, from
    the highest bit down, by swapping or inverting lower bits; then Gray-coded,
    and their bits interleaved.
    """
    def put(cell: Column, values: dict[int, Column]) -> Column:
        return F.array(*[values.get(i, cell[i]) for i in range(dimensions)])

    def turn(cell: Column, level: Column, axis: int) -> Column:
        low = level - 1
        swap = cell[0].bitwiseXOR(cell[axis]).bitwiseAND(low)
        inverted = put(cell, {0: cell[0].bitwiseXOR(low)})
        swapped = put(cell, {0: cell[0].bitwiseXOR(swap), axis: cell[axis].bitwiseXOR(swap)}) if axis else cell
        return F.when(cell[axis].bitwiseAND(level) != 0, inverted).otherwise(swapped)

    turns = F.array(*[F.struct(F.lit(1 << b).alias("level"), F.lit(axis).alias("axis"))
                      for b in range(bits - 1, 0, -1) for axis in range(dimensions)])

    def step(cell: Column, move: Column) -> Column:
        out = turn(cell, move["level"], 0)
        for axis in range(1, dimensions):
            out = F.when(move["axis"] == axis, turn(cell, move["level"], axis)).otherwise(out)
        return out

    def finish(cell: Column) -> Column:
        gray = [cell[0]]
        for i in range(1, dimensions):
            gray.append(gray[-1].bitwiseXOR(cell[i]))
        flip = F.lit(0)
        for b in range(bits - 1, 0, -1):
            flip = flip.bitwiseXOR(F.when(gray[-1].bitwiseAND(F.lit(1 << b)) != 0, (1 << b) - 1).otherwise(0))
        index = F.lit(0).cast("long")
        for b in range(bits - 1, -1, -1):
            for g in gray:
                bit = F.shiftright(g.bitwiseXOR(flip), b).bitwiseAND(F.lit(1))
                index = index * 2 + bit
        return index

    return F.aggregate(turns, steps, step, finish)


def hilbert_shards(df: DataFrame, dimensions: tuple[str, ...], shards: int, order: str,
                   bits: int = 4) -> DataFrame:
    """``df`` plus ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard).

    Shards are runs along the curve whose row counts differ by one at most.
    Rows of one cell are ordered by ``order``, so a cell that holds a third of
    all rows is spread over as many tasks and shards as it needs. Nulls count as
    the lowest step, repeated rows get slots of their own, and an empty table
    gives an empty table. Input columns named as the new ones are replaced.
    """
    df = df.drop("shard", "slot")
    steps = F.array(*[s.cast("int") for s in quantile_steps(df, dimensions, bits)])
    cells = df.withColumn("_curve", hilbert_index(steps, len(dimensions), bits))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(cells.repartitionByRange(parts, "_curve", order).sortWithinPartitions("_curve", order)
                    .withColumn("_row", F.monotonically_increasing_id()), "curve")
    # The id holds the task in its high bits and the row within the task in the low 33.
    part = F.shiftright("_row", 33)
    sizes = placed.groupBy(part.alias("_part")).count()
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"),
                          F.sum("count").over(Window.partitionBy(F.lit(0))).alias("_all"))
    # One row per task, so the table of starts is small whatever the input's size.
    ranked = (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
              .withColumn("_rank", F.expr(f"_before + (_row & {(1 << 33) - 1})"))
              .withColumn("shard", F.expr(f"int(_rank * {shards} div _all)"))
              .withColumn("slot", F.expr(f"_rank - (bigint(shard) * _all + {shards - 1}) div {shards}")))
    return ranked.drop("_part", "_before", "_all", "_rank", "_row", "_curve")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard. Each file in it holds a run of slots, in order, so no task takes a whole shard."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards laid along source, language and length."""
    docs = documents(spark, folder)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "source", "lang", F.octet_length(text).cast("long").alias("bytes"),
                       F.crc32(text).alias("text_crc32"))
    return hilbert_shards(rows, ("source", "lang", "bytes"), 24, "doc_id").select(
        "doc_id", (F.col("bytes") + 8).alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
