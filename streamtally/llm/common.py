"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.session import work_folder
from streamtally.sources.tables import read_table

# ASCII white space that separates words: blank, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Bytes of text that a Python worker handles at a time.
BATCH_BYTES = 1 << 19


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a table in the shared work folder and read back.

    Later steps then survive lost executors without redoing this one, and
    Spark plans them with the table's real size.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER_ASCII, UPPER_ASCII.lower()))


def text_batches(batches: Iterator, text: int = 1, limit: int = BATCH_BYTES) -> Iterator:
    """Cut Arrow batches so that each holds about ``limit`` bytes of its text column.

    A single longer text makes a batch of its own.
    """
    import pyarrow.compute as pc

    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def in_worker(key: tuple, make: Callable):
    """An object made once per Python worker process, kept for its later tasks."""
    import sys
    import types

    kept = sys.modules.setdefault("_streamtally_kept", types.ModuleType("_streamtally_kept"))
    held = kept.__dict__.setdefault("held", {})
    if key not in held:
        held[key] = make()
    return held[key]


def bitmap(keys: DataFrame, column: Column, bits: int) -> np.ndarray:
    """A set of ``2**bits`` flags (numpy, 64 in a word), set where the low bits of a key point.

    Its size is fixed. With more keys it rules out fewer values, never a real one.
    """
    at = column.bitwiseAND(F.lit((1 << bits) - 1))
    words = (keys.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(at & 63))")).alias("flags")).toArrow())
    flags = np.zeros(1 << (bits - 6), np.uint64)
    flags[words["word"].to_numpy()] = words["flags"].to_numpy().view(np.uint64)
    return flags


def folded(flags: np.ndarray) -> np.ndarray:
    """The bitmap for fewer low bits of the same keys, as short as it can be with one flag in 64 set at most.

    Every task gets a copy, so few keys should make a small one.
    """
    while len(flags) > 1 and int(np.bitwise_count(flags).sum()) * 2 <= len(flags):
        flags = flags[:len(flags) // 2] | flags[len(flags) // 2:]
    return flags


def flagged(flags: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which hashes (numpy uint64) the bitmap may hold."""
    at = values & np.uint64(len(flags) * 64 - 1)
    return (flags[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def maybe_in(df: DataFrame, name: str, keys: DataFrame, bits: int = 23) -> Column:
    """False only for rows of ``df`` whose ``name`` is surely not in the same column of ``keys``.

    Filtering on it before a join spares most other rows the shuffle. The test runs in Spark
    itself, so it adds no Python worker to tasks that have one for another step.
    """
    import pyarrow as pa

    flags = folded(bitmap(keys, F.xxhash64(name), bits))
    table = df.sparkSession.createDataFrame(pa.table({"flags": pa.array([flags.view(np.int64)])}))
    at = F.xxhash64(df[name]).bitwiseAND(F.lit(len(flags) * 64 - 1))
    word = F.get(table.scalar(), F.shiftright(at, 6).cast("int"))
    return F.getbit(word, at.bitwiseAND(F.lit(63)).cast("int")) == 1
