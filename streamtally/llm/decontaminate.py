"""Removal of benchmark passages from training documents.

The benchmark's word windows form a hash set that every worker gets. Documents
are scanned window by window against it; each hit is then compared word by word.
The set is sent in blocks of limited size, so a benchmark of any size works: each
block is one more step of the same scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.bytehash import ByteHashes, word_table, words_of
from streamtally.llm.common import documents, text_batches
from streamtally.sources.tables import read_table

# ASCII characters that are neither letters nor digits.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
WINDOW = 10
BLOCK_BYTES = 1 << 20

HITS = "doc_id {id}, text string, n_words long, spans array<array<int>>, items array<string>"


def benchmark_windows(texts: list[tuple[str, str | None]], window: int) -> dict[bytes, list[str]]:
    """The items' ids by window text: ``window`` words in a row, or all words of a shorter item."""
    table, found = word_table(SEPARATORS).tobytes(), {}
    for item, text in texts:
        words = (text or "").encode().translate(table).split(b" ")
        words = [w for w in words if w]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(b" ".join(words[i:i + window]), set()).add(str(item))
    return {w: sorted(items) for w, items in found.items()}


def _scan(windows: dict[bytes, list[str]]):
    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        table = word_table(SEPARATORS)
        known: dict[int, np.ndarray] = {}
        for n in {w.count(b" ") + 1 for w in windows}:
            own = [w for w in windows if w.count(b" ") + 1 == n]
            ends = np.cumsum([len(w) for w in own])
            hashes = ByteHashes(np.frombuffer(b"".join(own), np.uint8))
            known[n] = np.unique(hashes.of(np.concatenate([[0], ends[:-1]]), ends))
        for batch in text_batches(batches):
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            data, starts, ends, owner = words_of(texts, table)
            first = np.searchsorted(owner, np.arange(len(texts) + 1))
            hashes = ByteHashes(data)
            spans = [list(s or ()) for s in batch.column(3).to_pylist()]
            items = [set(s or ()) for s in batch.column(4).to_pylist()]
            for n, own in known.items():
                if len(starts) < n:
                    continue
                found = hashes.of(starts[:len(starts) - n + 1], ends[n - 1:])
                at = np.minimum(np.searchsorted(own, found), len(own) - 1)
                hits = np.flatnonzero((own[at] == found) & (owner[:len(starts) - n + 1] == owner[n - 1:]))
                for i in hits.tolist():
                    if matched := windows.get(data[starts[i]:ends[i + n - 1]].tobytes()):
                        doc = int(owner[i])
                        word = i - int(first[doc])
                        items[doc].update(matched)
                        if spans[doc] and spans[doc][-1][0] <= word <= spans[doc][-1][1]:
                            spans[doc][-1] = [spans[doc][-1][0], max(spans[doc][-1][1], word + n)]
                        else:
                            spans[doc].append([word, word + n])
            yield pa.record_batch({
                "doc_id": batch.column(0), "text": batch.column(1), "n_words": pa.array(np.diff(first), pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                "items": pa.array([sorted(i) for i in items], pa.list_(pa.string()))})

    return scan


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text``, ``n_words``, ``spans`` and ``items``.

    ``spans`` are word ranges (end exclusive) that a benchmark window covers;
    they may overlap where a text matches windows of several lengths or blocks.
    ``items`` are the ``item_id`` values found, as sorted text. Null texts have no
    words, repeated rows are scanned one by one and further columns are ignored.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    kind = HITS.format(id=docs.schema["doc_id"].dataType.simpleString())
    hits = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<array<int>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text")
        windows = benchmark_windows([tuple(r) for r in part.collect()], window)
        hits = hits.mapInArrow(_scan(windows), kind)
    return hits


def hit_words(spans: Column) -> Column:
    """How many words the ranges cover together."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda s, r: F.struct((s["n"] + F.greatest(r[1] - F.greatest(r[0], s["end"]), F.lit(0))).alias("n"),
                              F.greatest(s["end"], r[1]).alias("end")),
        lambda s: s["n"])


def remove_passages(hits: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of rows with hits, the covered words cut out of the text.

    The text between kept words stays as it was. ``text_hash`` is the hash of the
    whole text, which tells rows with the same id apart.
    """
    def cut(batches: Iterator) -> Iterator:
        import re

        import pyarrow as pa

        word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                places = [m.span() for m in word.finditer(text)]
                kept, at = [], 0
                for start, end in sorted(spans):
                    if places[end - 1][1] > at:
                        kept.append(text[at:max(at, places[start][0])])
                        at = places[end - 1][1]
                texts.append("".join([*kept, text[at:]]))
            yield pa.record_batch({"doc_id": batch.column(0), "text": pa.array(texts, pa.string()), "text_hash": batch.column(3)})

    kind = hits.schema["doc_id"].dataType.simpleString()
    found = hits.where(F.size("spans") > 0).select("doc_id", "text", "spans", F.xxhash64("text").alias("text_hash"))
    return found.mapInArrow(cut, f"doc_id {kind}, text string, text_hash long")


def decontaminate(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words stand in benchmark passages and whose they are."""
    hits = benchmark_hits(documents(spark, folder), read_table(spark, folder, "benchmark"))
    n_hit = hit_words(F.col("spans"))
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
