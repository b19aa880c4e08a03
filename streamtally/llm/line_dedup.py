"""Removal of lines that many documents share, such as menus and licence notes.

Lines are compared by key: white space stripped at both ends, A-Z in lower
case. Two 64-bit hashes stand for a key. The documents of each hash are counted
with partial sums, so a line in every document never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import WHITE_SPACE, documents, lower_ascii, stored


def text_lines(text: Column) -> Column:
    """The lines of a text; null counts as one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def shared_line_positions(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Per document (``_id``, ``_text`` as hash) the ascending 0-based positions of the lines to drop.

    The document with the largest id keeps its copies of a shared line.
    """
    key = lower_ascii(F.btrim(F.col("_line"), F.lit(WHITE_SPACE)))
    lines = (docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"), F.posexplode(text_lines(F.col("text"))).alias("_at", "_line"))
             .where(F.length("_line") >= min_chars)
             .select("_id", "_text", "_at", key.alias("_key")).where(F.length("_key") >= min_chars)
             .select("_id", "_text", "_at", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit(1), "_key").alias("_h2")))
    # As a table of its own it has a known size: small, it is broadcast, large, the join splits frequent lines.
    shared = stored(lines.groupBy("_h1", "_h2").agg(F.count_distinct("_id").alias("_docs"), F.max("_id").alias("_last"))
                    .where(F.col("_docs") >= min_docs).select("_h1", "_h2", "_last"), "shared-lines")
    return (lines.join(shared, ["_h1", "_h2"]).where(F.col("_id") < F.col("_last"))
            .groupBy("_id", "_text").agg(F.array_sort(F.collect_set("_at")).alias("_drop")))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with shared lines cut from ``text``, plus ``_n_lines`` and ``_n_dropped``.

    A line is shared if its key has ``min_chars`` characters and stands in
    ``min_docs`` documents. The other lines keep their order and form. Other
    columns pass through. A null text is one empty line and becomes an empty
    text; a null id never loses a line; rows with the same id count as one
    document, but each loses its own lines only; an empty table gives an empty table.
    """
    drop = shared_line_positions(docs, min_chars, min_docs)
    lines = text_lines(docs["text"])
    own = (docs["doc_id"] == drop["_id"]) & (F.xxhash64(docs["text"]) == drop["_text"])
    joined = docs.join(drop, own, "left").select(
        *[docs[c] for c in docs.columns], "_drop", lines.alias("_lines"))
    # What lies between two dropped positions is kept as one slice.
    cuts = F.concat(F.array(F.lit(-1)), F.col("_drop"))
    ends = F.concat(F.col("_drop"), F.array(F.size("_lines")))
    kept = F.flatten(F.transform(F.arrays_zip(cuts.alias("a"), ends.alias("b")),
                                 lambda c: F.slice(F.col("_lines"), c["a"] + 2, c["b"] - c["a"] - 1)))
    text = F.when(F.col("_drop").isNull(), F.coalesce(F.col("text"), F.lit(""))).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns],
                         F.size("_lines").cast("long").alias("_n_lines"),
                         F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("_n_dropped"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared, and a hash of the rest."""
    docs = documents(spark, folder).select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", F.col("_n_lines").alias("n_lines"),
        F.greatest("_n_dropped", F.lit(0)).alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))
