"""Removal of every long passage that occurs more than once in the corpus.

The corpus is put into suffix order by prefix-free parsing, as far as repeats of
``LENGTH`` bytes need it:

1. A rolling hash picks triggers: the places where it is lowest among all in
   some passage of that length. Equal passages have equal triggers, which cut
   the texts into phrases.
2. The dictionary holds each distinct phrase with its surroundings once. Triggers
   that occur once in the corpus can't lie in a repeat and are left out.
3. Suffixes that start in dictionary phrases with the same trigger are sorted, by
   hashes of their first ``LENGTH`` bytes, so equal ones stand side by side. The
   parse, which lists where each phrase occurs, carries the result to all texts.

Only hashes move between machines, but for the surroundings of phrases that
occur in several forms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.bytehash import ByteHashes, mixed
from streamtally.llm.common import bitmap, documents, flagged, maybe_in, stored, text_batches

LENGTH = 200
TRIGGER = 64
SPREAD = LENGTH - TRIGGER  # how far a repeat can reach beyond either end of a trigger
TRIGGER_FLAGS = 26
PIECE = 1 << 20
# About how many phrases are compared at once.
SLICE = 1000
# Triggers with more phrases than this are resolved suffix by suffix in separate tasks.
LARGE_GROUP = 5000
LAST = np.uint64(2**64 - 1)


def _slide(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each value and the ``size - 1`` after it; shorter by that many."""
    step = 1
    while step * 2 <= size:
        values = best(values[:-step], values[step:])
        step *= 2
    return best(values[:len(values) - size + step], values[size - step:]) if size > step else values


def triggers(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the texts' triggers are: (text, position, hash, hash of the surroundings)."""
    none = np.empty(0, np.int64)
    pieces = [(i, start, t[max(start - LENGTH * 2, 0):start + PIECE + LENGTH * 2])
              for i, t in enumerate(texts) if len(t) >= LENGTH for start in range(0, len(t), PIECE)]
    if not pieces:
        return none, none, none.view(np.uint64), none.view(np.uint64)
    data = np.frombuffer(b"".join(p for _, _, p in pieces), np.uint8)
    ends = np.cumsum([len(p) for _, _, p in pieces])
    hashes = ByteHashes(data)
    order = mixed(hashes.windows(TRIGGER))
    least = _slide(order, SPREAD + 1, np.minimum)
    # Passages that reach into the next text pick nothing.
    for end in ends[:-1]:
        least[max(end - LENGTH + 1, 0):end] = 0
    picks = np.concatenate([np.zeros(SPREAD, np.uint64), least, np.zeros(SPREAD, np.uint64)])
    at = np.flatnonzero(_slide(picks, SPREAD + 1, np.maximum) == order)
    piece = np.searchsorted(ends, at, side="right")
    first, last = (ends - [len(p) for _, _, p in pieces])[piece], ends[piece]
    low, high = np.maximum(at - SPREAD, first), np.minimum(at + LENGTH, last)
    around = hashes.of(low, high) + mixed(((at - low) * 1000 + high - at).astype(np.uint64))
    text = np.array([i for i, _, _ in pieces])[piece]
    start = np.array([s for _, s, _ in pieces])[piece]
    place = at - first + np.maximum(start - LENGTH * 2, 0)
    own = (place >= start) & (place < start + PIECE)
    return text[own], place[own], order[at][own], mixed(around[own])


def phrase_suffixes(rows: dict[str, list]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of phrase surroundings that the phrase's own trigger stands for.

    ``rows`` has ``text`` (the surroundings), ``before`` (bytes ahead of the
    trigger), ``gram`` (its hash) and ``n`` (how often they occur). Returns, per
    suffix, its row, its start and the hash of its first ``LENGTH`` bytes.
    """
    texts, before = rows["text"], np.array(rows["before"], np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts) + bytes(2 * LENGTH), np.uint8)
    hashes = ByteHashes(data)
    order = mixed(hashes.windows(TRIGGER))
    steps = np.arange(2 * SPREAD + 1)
    around = order[begin[:, None] + steps]
    around[steps > (sizes - TRIGGER)[:, None]] = LAST
    own = around[np.arange(len(texts)), before][:, None]
    lower = (around < own) & (steps < before[:, None])
    from_ = np.where(lower.any(axis=1), lower.shape[1] - np.argmax(lower[:, ::-1], axis=1), 0)
    after = (around <= own) & (steps > before[:, None])
    until = np.where(after.any(axis=1), np.argmax(after, axis=1) - SPREAD - 1, sizes)
    until = np.minimum(np.minimum(until, before), sizes - LENGTH)
    row, start = np.nonzero((steps >= from_[:, None]) & (steps <= until[:, None]))
    places = begin[row] + start
    return row, start, mixed(hashes.of(places, places + LENGTH) + mixed(np.array(rows["gram"], np.int64).view(np.uint64)[row]))


SURROUNDINGS = "gram long, around long, n long, before int, text binary"


def _surroundings(batches: Iterator) -> Iterator:
    """Cut the surroundings of each listed trigger out of its text."""
    import pyarrow as pa

    for batch in text_batches(batches, text=0):
        out: list[tuple] = []
        for text, phrases in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = text.encode()
            for p in phrases:
                low = max(p["at"] - SPREAD, 0)
                out.append((p["gram"], p["around"], p["n"], p["at"] - low, data[low:p["at"] + LENGTH]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 5, kinds)],
                              names=["gram", "around", "n", "before", "text"])


def _matches(batches: Iterator) -> Iterator:
    """Which phrases share a suffix with another, from batches sorted by trigger."""
    import pyarrow as pa

    def match(table: pa.Table) -> pa.RecordBatch:
        rows = table.to_pydict()
        row, start, suffix = phrase_suffixes(rows)
        place = np.argsort(suffix)
        ordered = suffix[place]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)]
        group = np.cumsum(new) - 1
        often = np.bincount(group, np.array(rows["n"])[row[place]])[group] > 1 if len(group) else new
        row, start = row[place][often], start[place][often]
        low, high = np.full(table.num_rows, LENGTH * 2), np.full(table.num_rows, -1)
        np.minimum.at(low, row, start)
        np.maximum.at(high, row, start)
        hit, before = high >= 0, np.array(rows["before"])
        return pa.record_batch([table["gram"].combine_chunks(), table["around"].combine_chunks(),
                                pa.array(low - before, pa.int32()), pa.array(high + LENGTH - before, pa.int32())],
                               names=["gram", "around", "low", "high"]).filter(pa.array(hit))

    def matches(table: pa.Table, grams: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Suffixes take a hundred times the phrases' memory, so few phrases are handled at once, but whole triggers.
        start = 0
        while start < len(grams):
            end = int(np.searchsorted(grams, grams[min(start + SLICE, len(grams)) - 1], side="right"))
            yield match(table.slice(start, end - start))
            start = end

    held, size = [], 0
    for batch in batches:
        held, size = [*held, batch], size + batch.num_rows
        if size >= LARGE_GROUP:
            table = pa.Table.from_batches(held)
            grams = table["gram"].to_numpy()
            whole = int(np.searchsorted(grams, grams[-1]))  # the last trigger may go on in the next batch
            yield from matches(table.slice(0, whole), grams[:whole])
            held, size = table.slice(whole).to_batches(), len(grams) - whole
    if size:
        table = pa.Table.from_batches(held)
        yield from matches(table, table["gram"].to_numpy())


def _suffixes(batches: Iterator) -> Iterator:
    """One row for each suffix, for triggers with very many phrases."""
    import pyarrow as pa

    for batch in text_batches(batches, text=4, limit=1 << 18):
        rows = batch.to_pydict()
        row, start, suffix = phrase_suffixes(rows)
        low = start - np.array(rows["before"])[row]
        yield pa.record_batch({"suffix": pa.array(suffix.view(np.int64)), "gram": batch.column(0).take(pa.array(row)),
                               "around": batch.column(1).take(pa.array(row)), "n": batch.column(2).take(pa.array(row)),
                               "low": pa.array(low, pa.int32())})


def text_key() -> Column:
    """What names a row's text: its ``doc_id`` or, where that is null, a hash of the text."""
    return F.coalesce(F.concat(F.lit("id "), F.col("doc_id").cast("string")), F.sha2(F.coalesce("text", F.lit("")), 256))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Per document with repeats: ``_id`` (its ``text_key``) and ``_ranges``, byte ranges (end exclusive) that may overlap."""
    def grams(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in text_batches(batches, text=0):
            yield pa.record_batch({"gram": pa.array(triggers([(t or "").encode() for t in batch.column(0).to_pylist()])[2].view(np.int64))})

    repeated = docs.select("text").mapInArrow(grams, "gram long").groupBy("gram").count().where("count > 1")
    flags = docs.sparkSession.sparkContext.broadcast(bitmap(repeated, F.col("gram"), TRIGGER_FLAGS))

    def places(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in text_batches(batches):
            text, at, gram, around = triggers([(t or "").encode() for t in batch.column(1).to_pylist()])
            known = flagged(flags.value, gram)
            yield pa.record_batch({"_id": batch.column(0).take(pa.array(text[known])), "at": pa.array(at[known], pa.int32()),
                                   "gram": pa.array(gram[known].view(np.int64)), "around": pa.array(around[known].view(np.int64))})

    parse = stored(docs.select(text_key().alias("_id"), "text")
                   .mapInArrow(places, "_id string, at int, gram long, around long"), "parse")

    phrases = parse.groupBy("gram", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("_id", "at")).alias("first"))
    dictionary = stored(phrases, "dictionary")
    forms = dictionary.groupBy("gram").agg(F.count(F.lit(1)).alias("forms")).where("forms > 1")
    several = stored(dictionary.join(forms, "gram").select("gram", "around", "n", "forms", "first.*"), "phrases")

    def surroundings(rows: DataFrame) -> DataFrame:
        by_text = rows.groupBy("_id").agg(F.collect_list(F.struct("gram", "around", "n", "at")).alias("phrases"))
        texts = docs.select(text_key().alias("_id"), "text")
        return (texts.where(maybe_in(texts, "_id", by_text)).join(by_text, "_id").select("text", "phrases")
                .mapInArrow(_surroundings, SURROUNDINGS))

    found = (surroundings(several.where(F.col("forms") <= LARGE_GROUP)).repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(_matches, "gram long, around long, low int, high int"))
    large = several.where(F.col("forms") > LARGE_GROUP)
    if not large.isEmpty():
        suffixes = stored(surroundings(large).mapInArrow(_suffixes, "suffix long, gram long, around long, n long, low int"), "suffixes")
        often = suffixes.groupBy("suffix").agg(F.sum("n").alias("times")).where("times > 1").select("suffix")
        found = found.union(suffixes.join(often, "suffix").groupBy("gram", "around").agg(
            F.min("low").alias("low"), (F.max("low") + LENGTH).alias("high")))
    whole = dictionary.where("n > 1").select("gram", "around", F.lit(-SPREAD).alias("low"), F.lit(LENGTH).alias("high"))
    return (parse.join(whole.union(found), ["gram", "around"])
            .select("_id", F.struct(F.greatest(F.col("at") + F.col("low"), F.lit(0)).alias("start"),
                                    (F.col("at") + F.col("high")).alias("end")).alias("range"))
            .groupBy("_id").agg(F.collect_list("range").alias("_ranges")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Every byte goes that lies in a string of ``LENGTH`` bytes which also starts
    anywhere else, in the same text or another. ``kept`` holds the other bytes
    of the UTF-8 text; a cut may fall inside a character. Null texts are empty,
    repeated rows repeat each other and lose all such strings, further columns
    are ignored, and an empty table gives an empty table. ``doc_id`` must name
    one text, unless it is null: such rows are documents of their own.
    """
    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in text_batches(batches):
            kept, removed, spans = [], [], []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, parts, end, n = (text or "").encode(), [], 0, 0
                for r in sorted(ranges or (), key=lambda r: r["start"]):
                    if r["start"] > end or not n:
                        parts.append(data[end:r["start"]])
                        n += 1
                    end = max(end, min(r["end"], len(data)))
                parts.append(data[end:])
                kept.append(b"".join(parts))
                removed.append(len(data) - len(kept[-1]))
                spans.append(n)
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_bytes": pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    ranges = stored(repeated_ranges(docs), "ranges")
    texts = docs.select(text_key().alias("_id"), "doc_id", "text")
    hit = F.coalesce(maybe_in(texts, "_id", ranges), F.lit(False))
    none = F.lit(None).cast(ranges.schema["_ranges"].dataType)
    joined = texts.where(hit).join(ranges, "_id", "left").union(texts.where(~hit).withColumn("_ranges", none))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "_ranges").mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere, and a hash of the rest."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
