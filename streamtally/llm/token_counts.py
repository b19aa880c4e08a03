"""Token counts of texts under a SentencePiece model, without keeping the tokens.

Texts are encoded in batches of about equal bytes. Long texts are first cut at
places that no token can span, so memory stays bounded and the counts add up
to that of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import documents, text_batches

PIECE_CHARS = 1 << 16
CONTEXT_LIMIT = 4096


def safe_pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Parts of about ``size`` characters that tokenise on their own as they do within the text.

    A cut replaces one blank between two letters or digits. The model marks it
    as the start of a word, just as it marks the start of a text, and no token
    holds such a mark behind other characters. Text without such a place isn't cut.
    """
    import re

    pieces, start, seam = [], 0, re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")
    while len(text) - start > size and (cut := seam.search(text, start + size)):
        pieces.append(text[start:cut.start()])
        start = cut.end()
    return [*pieces, text[start:]]


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` and ``n_tokens``.

    ``model`` is a SentencePiece model file's content. No begin or end tokens
    are added. A null or empty text has no bytes and no tokens; repeated rows
    are counted one by one; further columns are ignored.
    """
    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import sentencepiece

        from_model = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in text_batches(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            pieces = [safe_pieces(t) for t in texts]
            lengths = iter([len(ids) for ids in from_model.encode([p for parts in pieces for p in parts], num_threads=1)])
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array([sum(next(lengths) for _ in parts) for parts in pieces], pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count and whether it is over the context limit.

    ``tokenizers`` is the folder of tokenizer files (default: ``TOKENIZER_DIR``).
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        counts = count_tokens(documents(spark, folder), model.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)
