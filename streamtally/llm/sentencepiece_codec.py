"""SentencePiece encoding and decoding with the tokenizers library.

The model file is read directly: its pieces, scores, kinds and normaliser
settings are rebuilt as a tokenizers model, for both unigram and BPE files. The
first batch of each task is also encoded with the SentencePiece library, and the
job stops if the two differ.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import documents, in_worker, text_batches
from streamtally.llm.unit_ids import UnitIds

MARK = "▁"
# Kinds of pieces and of models, as numbered in the file format.
UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2

# Encoded units that a worker remembers, about 100 MB.
KEPT_UNITS = 400_000


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of one protobuf message: integers, or bytes for all else."""
    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        tag, at = varint(at)
        if tag & 7 == 0:
            value, at = varint(at)
        else:
            size, at = {1: (8, at), 5: (4, at)}.get(tag & 7) or varint(at)
            value, at = data[at:at + size], at + size
        yield tag >> 3, value


class SentencePieceCodec:
    """Encoder and decoder for the content of a SentencePiece model file."""

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer, decoders, models, normalizers

        pieces, trainer, rules = [], {}, {}
        for number, value in fields(model):
            if number == 1:
                piece = dict(fields(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, 1)))
            elif number == 2:
                trainer = dict(fields(value))
            elif number == 3:
                rules = dict(fields(value))
        if any(kind == USER_DEFINED for _, _, kind in pieces):
            raise ValueError("models with user-defined symbols are not supported")
        if any(MARK in text.lstrip(MARK) for text, _, _ in pieces):
            raise ValueError("models with pieces that span words are not supported")
        unknown = next(i for i, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN)
        fallback = bool(trainer.get(35, 0))
        self.prefix, self.squeeze = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        self.charsmap = normalizers.Precompiled(rules[2]) if rules.get(2) else None
        if trainer.get(3, UNIGRAM) == UNIGRAM:
            core = models.Unigram([(text, score) for text, score, _ in pieces], unknown, fallback)
        elif trainer[3] == BPE:
            ids = {text: i for i, (text, _, _) in enumerate(pieces)}
            usable = {text: score for text, score, kind in pieces if kind not in (UNKNOWN, CONTROL, UNUSED)}
            # A pair joins when the result is a piece; the best-scored result first.
            joins = [(-score, ids[text], text[:i], text[i:]) for text, score in usable.items()
                     for i in range(1, len(text)) if text[:i] in usable and text[i:] in usable]
            core = models.BPE(ids, [(left, right) for _, _, left, right in sorted(joins)],
                              unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)
        else:
            raise ValueError("only unigram and BPE models are supported")
        self.tokenizer = Tokenizer(core)
        self.tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                                    *[decoders.Strip(" ", 1, 0)] * self.prefix])
        self.units = UnitIds(lambda units: [e.ids for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)],
                             limit=KEPT_UNITS)
        self.parts = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
        # A byte piece is written as <0x41>.
        written = [bytes([int(text[1:-1], 16)]) if kind == BYTE else text.replace(MARK, " ").encode() for text, _, kind in pieces]
        self.written = np.frombuffer(b"".join(written), np.uint8)
        self.edges = np.concatenate([[0], np.cumsum(list(map(len, written)))])

    def normalise(self, text: str) -> str:
        """The text as the model sees it: character rules applied and blanks marked."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        text = text.replace(" ", MARK)
        if self.squeeze:
            text = re.sub(f"{MARK}+", MARK, text).strip(MARK)
        return MARK + text if self.prefix and text else text

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each."""
        return self.units.of([self.parts.findall(self.normalise(t)) for t in texts])

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The text of each list of ids, as the tokenizers library decodes it."""
        return self.decode_row(np.array([i for one in ids for i in one], np.int64), np.array(list(map(len, ids)), np.int64))

    def decode_row(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The same for lists that stand in a row, with the length of each."""
        known = (ids >= 0) & (ids < len(self.edges) - 1)
        starts = self.edges[np.where(known, ids, 0)]
        sizes = np.where(known, self.edges[np.where(known, ids, 0) + 1] - starts, 0)
        after = np.concatenate([[0], np.cumsum(sizes)])
        data = self.written[np.repeat(starts - after[:-1], sizes) + np.arange(after[-1])].tobytes()
        first = np.concatenate([[0], np.cumsum(lengths)])
        strange = np.concatenate([[0], np.cumsum(~known)])[first]
        texts = []
        for i, (start, end) in enumerate(zip(after[first], after[first[1:]])):
            try:
                if strange[i + 1] > strange[i]:
                    raise ValueError("an id of no piece")
                text = data[start:end].decode()
                texts.append(text.removeprefix(" ") if self.prefix else text)
            except ValueError:  # also bytes that are no character
                texts.append(self.tokenizer.decode(ids[first[i]:first[i + 1]].tolist(), skip_special_tokens=False))
        return texts


def codec_for(model: bytes, threads: int = 1) -> SentencePieceCodec:
    """The codec of this worker process; batches are encoded by ``threads`` threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    return in_worker(("sentencepiece", hash(model)), lambda: SentencePieceCodec(model))


def encode_texts(docs: DataFrame, model: bytes, threads: int = 1) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``ids``, the tokens of the whole text.

    Neither begin nor end tokens are added. Null and empty texts give an empty
    list, repeated rows are encoded one by one, further columns are ignored.
    """
    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import sentencepiece

        codec, checked = codec_for(model, threads), False
        for batch in text_batches(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids, lengths = codec.encode(texts)
            edges = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            if not checked:
                checked, own = True, sentencepiece.SentencePieceProcessor(model_proto=model)
                for text, start, end in zip(texts[:20], edges, edges[1:]):
                    if own.encode(text) != ids[start:end].tolist():
                        raise ValueError(f"ids differ from the SentencePiece library's: {text[:200]!r}")
                del own
            yield pa.record_batch({"doc_id": batch.column(0),
                                   "ids": pa.ListArray.from_arrays(pa.array(edges), pa.array(ids.astype(np.int32)))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(tokens: DataFrame, model: bytes, threads: int = 1) -> DataFrame:
    """Per row of ``tokens`` (``doc_id``, ``ids``): ``doc_id``, ``ids`` and their ``text``; null ids give an empty one."""
    def decode(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        codec = codec_for(model, threads)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                lengths = pc.fill_null(pc.list_value_length(part.column(1)), 0).to_numpy(zero_copy_only=False)
                texts = codec.decode_row(part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64), lengths)
                yield pa.record_batch({"doc_id": part.column(0), "ids": part.column(1), "text": pa.array(texts, pa.string())})

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")


def read_model(tokenizers: str | None = None) -> bytes:
    """The SentencePiece model in a folder of tokenizer files (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return model.read()


def sentencepiece_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token ids, with the hash of the text that they decode to."""
    model = read_model(tokenizers)
    decoded = decode_ids(encode_texts(documents(spark, folder), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          F.sha2("text", 256).alias("decoded_sha256"))
