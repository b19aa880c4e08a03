"""Search for licence wording, also where it was shortened or reworded.

Every run of ``RUN`` words of a document is joined to the places where the
templates have it. A match votes for a diagonal: the word at which the template
would have to start. Copied wording puts its votes on one diagonal, and each
inserted or missing word moves them to one nearby. Where neighbouring diagonals
have enough votes together, the words themselves are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.bytehash import ByteHashes, mixed, word_table, words_of
from streamtally.llm.common import documents, maybe_in, stored, text_batches
from streamtally.llm.decontaminate import SEPARATORS
from streamtally.llm.license_templates import NOTICES, PHRASES

RUN = 3

Template = tuple[str, str, float]


def run_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all runs of ``RUN`` words: their text's number, their first word's number and their hash."""
    data, starts, ends, owner = words_of(texts, word_table(SEPARATORS))
    n = max(len(starts) - RUN + 1, 0)
    inside = np.flatnonzero(owner[:n] == owner[len(owner) - n:])
    hashes = mixed(ByteHashes(data).of(starts[inside], ends[inside + RUN - 1])).view(np.int64)
    return owner[inside], inside - np.searchsorted(owner, owner[inside]), hashes


def template_words(text: str) -> list[bytes]:
    return text.encode().translate(word_table(SEPARATORS).tobytes()).split()


def drift(template: Template) -> int:
    """By how many words the parts of a match may be displaced against each other."""
    return int(len(template_words(template[1])) * (1 - template[2]) + 1e-9)


def votes_needed(template: Template) -> int:
    """Each word that differs spoils at most ``RUN`` votes."""
    return max(1, len(template_words(template[1])) - RUN + 1 - RUN * drift(template))


def diagonal_votes(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Per document (``doc_id`` and ``text_hash``), the diagonals with votes: ``[template, diagonal, votes]``."""
    import pyarrow as pa

    def runs(batches: Iterator) -> Iterator:
        for batch in text_batches(batches):
            owner, at, hashes = run_hashes([(t or "").encode() for t in batch.column(1).to_pylist()])
            yield pa.record_batch({"doc_id": batch.column(0).take(pa.array(owner)), "text_hash": batch.column(2).take(pa.array(owner)),
                                   "at": pa.array(at, pa.int64()), "run": pa.array(hashes)})

    # Handed over as an Arrow table, so that Spark knows its size when it plans the join.
    owner, at, hashes = run_hashes([t.encode() for _, t, _ in templates])
    places = docs.sparkSession.createDataFrame(pa.table({"run": hashes, "template": owner, "place": at}))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
             .mapInArrow(runs, f"doc_id {kind}, text_hash long, at long, run long").join(places, "run"))
    votes = (found.groupBy("doc_id", "text_hash", "template", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.count(F.lit(1)).alias("votes")))
    return votes.groupBy("doc_id", "text_hash").agg(F.collect_list(F.array("template", "diagonal", "votes")).alias("votes"))


def common_words(a: list[bytes], b: list[bytes]) -> tuple[int, int, int]:
    """Length of the longest common subsequence, and where in ``b`` it starts and ends (exclusive)."""
    best = [(0, 0, 0)] * (len(b) + 1)
    for word in a:
        before, best = best, [(0, 0, 0)]
        for j, other in enumerate(b):
            if word == other:
                n, start, _ = before[j]
                best.append((n + 1, start if n else -j, -j - 1))
            else:
                best.append(max(before[j + 1], best[j]))
    n, start, end = best[-1]
    return n, -start, -end


def template_spans(words: list[bytes], votes: list[list[int]], templates: Sequence[tuple]) -> list[tuple]:
    """``(label, template, start, end, share)`` of the places that hold enough of a template."""
    by_template, found = defaultdict(lambda: defaultdict(int)), []
    for template, diagonal, n in votes:
        by_template[template][diagonal] += n
    for number, diagonals in sorted(by_template.items()):
        label, text, share, slack, needed = templates[number]
        order, free = sorted(diagonals), 0
        for first in order:
            near = sum(diagonals.get(first + i, 0) for i in range(slack + 1))
            if near < needed or first < free:
                continue
            from_word = max(first, 0)
            n, start, end = common_words(text, words[from_word:first + len(text) + slack])
            if n >= share * len(text):
                found.append((label, number, from_word + start, from_word + end, n / len(text)))
                free = from_word + end if slack else first + 1
    return found


SPANS = "array<struct<label: string, template: int, start: long, end: long, share: double>>"


def license_spans(docs: DataFrame, templates: Sequence[Template] = (*PHRASES, *NOTICES)) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words`` and the ``spans`` that hold licence wording.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    Spans count words from 0, the end exclusive. ``share`` is how much of the
    template they hold. A template that must stand word for word (share 1) is found at every place, a
    looser one at places that don't overlap. Null and empty texts have no words,
    repeated rows are answered each, further columns are ignored, and an empty
    table gives an empty table.
    """
    if short := [t for _, t, _ in templates if len(template_words(t)) < RUN]:
        raise ValueError(f"a template needs {RUN} words: {short}")
    docs = docs.select("doc_id", "text")
    votes = stored(diagonal_votes(docs, templates), "license-votes")
    prepared = [(t[0], template_words(t[1]), t[2], drift(t), votes_needed(t)) for t in templates]

    def verify(batches: Iterator) -> Iterator:
        import pyarrow as pa

        table = word_table(SEPARATORS)
        kind = pa.list_(pa.struct([("label", pa.string()), ("template", pa.int32()), ("start", pa.int64()),
                                   ("end", pa.int64()), ("share", pa.float64())]))
        names = [f.name for f in kind.value_type]
        for batch in text_batches(batches):
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            owner = words_of(texts, table)[3]
            spans = [template_spans(text.translate(table.tobytes()).split(), own, prepared) if own else []
                     for text, own in zip(texts, batch.column(2).to_pylist())]
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(np.bincount(owner, minlength=len(texts)), pa.int64()),
                                   "spans": pa.array([[dict(zip(names, s)) for s in own] for own in spans], kind)})

    # Only documents with votes are moved to meet them.
    maybe = maybe_in(docs, "doc_id", votes)
    own = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("text_hash"))
    voted = docs.where(maybe).join(votes.withColumnRenamed("doc_id", "_id"), own, "left").select("doc_id", "text", "votes")
    rest = docs.where(~maybe).select("doc_id", "text", F.lit(None).cast("array<array<long>>").alias("votes"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return voted.unionByName(rest).mapInArrow(verify, f"doc_id {kind}, n_words long, spans {SPANS}")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the phrases that name a licence and all licences that its wording shows."""
    found = license_spans(documents(spark, folder).select("doc_id", "text"))
    phrases = F.filter("spans", lambda s: s["template"] < len(PHRASES))
    starts = F.transform(phrases, lambda s: s["start"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
