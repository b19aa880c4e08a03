"""Token ids in compressed files that can be decoded piece by piece.

Ids are Huffman-coded with one code for the whole corpus. Its lengths are
limited, so a table finds each id in one look-up, and canonical, so the lengths
alone restore it. Each document is a block of its own with the bit offset of
every 128th token: readers can start at any of them and decode all in step.

A token folder holds two Parquet tables: ``code`` (id, length) and ``blocks``,
sorted by document id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.common import BATCH_BYTES, WHITE_SPACE, documents, in_worker, stored, text_batches
from streamtally.llm.unit_ids import UnitIds
from streamtally.session import work_folder

if TYPE_CHECKING:
    import pyarrow as pa
    from tokenizers import Tokenizer

CODE_BITS = 20
CHECKPOINT = 128
END_ID = 2


def code_lengths(counts: np.ndarray, limit: int = CODE_BITS) -> np.ndarray:
    """Best code lengths of at most ``limit`` bits for symbols with these counts (package-merge)."""
    n = len(counts)
    limit = max(limit, (n - 1).bit_length())
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    weights, levels = leaves, [np.ones(n, bool)]
    for _ in range(limit - 1):
        pairs = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        place = np.argsort(both, kind="stable")
        weights = both[place]
        levels.append(place < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        used = int(is_leaf[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class HuffmanCode:
    """The canonical code for ids (ascending) with these lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.bits = int(lengths.max())
        order = np.lexsort((ids, lengths))
        sizes = np.left_shift(1, self.bits - lengths[order])
        firsts = np.cumsum(sizes) - sizes
        size = int(ids.max()) + 1
        self.lengths, self.codes = np.zeros(size, np.int64), np.zeros(size, np.uint64)
        self.lengths[ids] = lengths
        self.codes[ids[order]] = firsts >> (self.bits - lengths[order])
        self.table = np.repeat(ids[order], sizes).astype(np.uint32)

    def encode(self, ids: np.ndarray, tokens: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """Per document (``tokens`` ids each): its coded bytes and its checkpoints' bit offsets."""
        lengths, edges = self.lengths[ids], np.concatenate([[0], np.cumsum(tokens)])
        ends = np.concatenate([[0], np.cumsum(lengths)])
        words = (np.diff(ends[edges]) + 31) // 32
        first_word = np.concatenate([[0], np.cumsum(words)])
        at = ends[:-1] + np.repeat(first_word[:-1] * 32 - ends[edges[:-1]], tokens)
        # Each code falls into one or two 32-bit words; codes never overlap, so sums set the bits.
        placed = self.codes[ids] << (64 - (at & 31) - lengths).astype(np.uint64)
        size = int(first_word[-1]) + 1
        high = np.bincount(at >> 5, (placed >> np.uint64(32)).astype(np.float64), size)
        low = np.bincount((at >> 5) + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), size + 1)[:size]
        data = (high + low).astype(np.uint32).astype(">u4").tobytes()
        blocks = [data[4 * a:4 * b] for a, b in zip(first_word, first_word[1:])]
        return blocks, [at[a:b:CHECKPOINT] - 32 * w for a, b, w in zip(edges, edges[1:], first_word)]

    def decode(self, blocks: list[bytes], checkpoints: list[np.ndarray], tokens: np.ndarray) -> np.ndarray:
        """The ids of all documents in a row."""
        data = np.frombuffer(b"".join(blocks) + bytes(8), np.uint8).astype(np.uint32)
        words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        starts = np.concatenate([[0], np.cumsum([len(b) for b in blocks])]) * 8
        pieces = [len(c) for c in checkpoints]
        at = np.concatenate([np.empty(0, np.int64), *checkpoints]).astype(np.int64) + np.repeat(starts[:-1], pieces)
        edges = np.cumsum(tokens) - tokens
        step = np.arange(len(at)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        to = np.repeat(edges, pieces) + step * CHECKPOINT
        left = np.minimum(np.repeat(tokens, pieces) - step * CHECKPOINT, CHECKPOINT)
        order = np.argsort(-left, kind="stable")
        at, to, left = at[order], to[order], left[order]
        out = np.empty(int(tokens.sum()), np.uint32)
        running = np.searchsorted(-left, -np.arange(CHECKPOINT), side="left")
        for i in range(CHECKPOINT):
            n = running[i]
            if not n:
                break
            here = at[:n]
            ids = self.table[(words[here >> 3] << (here & 7).astype(np.uint32)) >> np.uint32(32 - self.bits)]
            out[to[:n] + i] = ids
            at[:n] = here + self.lengths[ids]
        return out


# Kinds of bytes: white space, letters, digits, other ASCII characters, apostrophes, and parts of longer characters.
BLANK, LETTER, DIGIT, SIGN, QUOTE, WIDE = range(6)
KINDS = np.full(256, WIDE, np.uint8)
KINDS[:128] = SIGN
KINDS[list(WHITE_SPACE.encode())] = BLANK
KINDS[list(ascii_letters.encode())] = LETTER
KINDS[list(digits.encode())] = DIGIT
KINDS[ord("'")] = QUOTE

# Whether a word ends between two kinds. An apostrophe may belong to the letters behind it, as in "it's".
ENDS_AT_BLANKS = np.zeros((6, 6), bool)
ENDS_AT_BLANKS[:, BLANK] = True
ENDS = ENDS_AT_BLANKS.copy()
ENDS[LETTER, [DIGIT, SIGN, QUOTE]] = True
ENDS[DIGIT, [LETTER, DIGIT, SIGN, QUOTE]] = True
ENDS[SIGN, [LETTER, DIGIT]] = True
ENDS[QUOTE, DIGIT] = True

BLANKS = bytes.maketrans(WHITE_SPACE.encode(), b" " * len(WHITE_SPACE))
LOWER = bytes.maketrans((WHITE_SPACE + ascii_uppercase).encode(), (" " * len(WHITE_SPACE) + ascii_lowercase).encode())


def word_ends(tokenizer: Tokenizer) -> np.ndarray:
    """Where words end for this model: ``ENDS`` if it keeps letters, signs and single digits apart, else at white space alone."""
    rules = tokenizer.pre_tokenizer
    parts = [part for part, _ in rules.pre_tokenize_str("ab+-12a+1'2a'")] if rules else []
    return ENDS if parts == ["ab", "+-", "1", "2", "a", "+", "1", "'", "2", "a", "'"] else ENDS_AT_BLANKS


def split_words(texts: pa.Array, ends: np.ndarray, special: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, A-Z in lower case and with a blank ahead if there was one, and their number per text.

    Texts with one of the ``special`` tokens keep their case and are divided at white space alone.
    """
    import pyarrow as pa

    texts = texts.fill_null("").cast(pa.string())
    _, edges, data = texts.buffers()
    edges = np.frombuffer(edges, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = data[edges[0]:edges[-1]].to_pybytes() if data else b""
    edges = edges - edges[0]
    lower = raw.translate(LOWER)
    kinds = KINDS[np.frombuffer(lower, np.uint8)]
    starts = np.ones(len(raw) + 1, bool)
    starts[1:-1] = ends.ravel()[kinds[:-1] * np.uint8(6) + kinds[1:]]
    marks = [m for m in (s.lower().encode() for s in special) if m in lower]
    if marks:
        kept = bytearray(lower)
        for a, b in zip(edges, edges[1:]):
            if any(m in lower[a:b] for m in marks):
                kept[a:b] = raw[a:b].translate(BLANKS)
                starts[a:b] = kinds[a:b] == BLANK
        lower = bytes(kept)
    starts[edges] = True
    at = np.flatnonzero(starts)
    words = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(lower))
    return words, np.diff(np.searchsorted(at, edges))


def word_ids(tokenizer: str) -> UnitIds:
    """Ids of words under a tokenizers JSON file's content."""
    from tokenizers import Tokenizer, pre_tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    own, as_bytes = Tokenizer.from_str(tokenizer), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def encode(words: list[str]) -> list[list[int]]:
        # The rules ahead of the model don't divide words of letters alone.
        plain = [w if w.isascii() else own.normalizer.normalize_str(w) for w in words]
        plain = [w if w.isalpha() and w.islower() else "" for w in plain]
        others = iter(own.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [[t.id for t in own.model.tokenize(p if p.isascii() else as_bytes.pre_tokenize_str(p)[0][0])]
                if p else next(others).ids for p in plain]

    return UnitIds(encode)


def tokenised(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every text, ``end_id`` last.

    ``tokenizer`` is a tokenizers JSON file's content for a model that ignores
    case and drops white space, so that words can be encoded on their own. Null
    texts count as empty, repeated rows are encoded one by one, and further
    columns are ignored.
    """
    from tokenizers import Tokenizer

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        units = in_worker(("tokenizer", hash(tokenizer)), lambda: word_ids(tokenizer))
        # Large batches repeat most of their words, and each word is looked up once in a batch.
        for batch in text_batches(batches, limit=4 * BATCH_BYTES):
            words, sizes = split_words(batch.column(1), ends, special)
            found = words.dictionary_encode()
            plain = pc.ascii_ltrim(found.dictionary, " ").to_numpy(zero_copy_only=False)
            ids, lengths = units.put_together(units.numbers(plain, len(plain))[found.indices.to_numpy()], sizes)
            ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4").tobytes()
            edges = np.concatenate([[0], np.cumsum(lengths + 1)]) * 4
            yield pa.record_batch({"doc_id": batch.column(0),
                                   "ids": pa.array([ids[a:b] for a, b in zip(edges, edges[1:])], pa.binary())})

    own = Tokenizer.from_str(tokenizer)
    ends, special = word_ends(own), [t.content for t in own.get_added_tokens_decoder().values()]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def count_ids(tokens: DataFrame) -> DataFrame:
    """How often each id occurs in the whole corpus (``id``, ``n``)."""
    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=len(total))
            own[:len(total)] += total
            total = own
        ids = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(ids, pa.int64()), "n": pa.array(total[ids], pa.int64())})

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write ``tokens`` (``doc_id``, ``ids``) as a token folder, sorted by ``doc_id``.

    The driver receives one count per id of the vocabulary. Null ids count as
    none; repeated rows are written one by one, next to each other.
    """
    spark = tokens.sparkSession
    counts = np.array(count_ids(tokens).orderBy("id").collect(), np.int64).reshape(-1, 2)
    ids, lengths = counts[:, 0], code_lengths(counts[:, 1])
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id long, length long").coalesce(1).write.parquet(f"{path}/code")

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        code = HuffmanCode(ids, lengths) if len(ids) else None
        for batch in text_batches(batches):
            found = [np.frombuffer(i or b"", "<u4") for i in batch.column(1).to_pylist()]
            sizes = np.array([len(i) for i in found])
            if code is None:
                blocks, points = [b""] * len(found), [np.empty(0)] * len(found)
            else:
                blocks, points = code.encode(np.concatenate(found), sizes)
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_tokens": pa.array(sizes, pa.int64()),
                "checkpoints": pa.array([p.astype("<u4").tobytes() for p in points], pa.binary()),
                "block": pa.array(blocks, pa.binary())})

    def number(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.record_batch([*batch.columns, pa.array(np.full(len(sizes), part), pa.int32()), pa.array(starts, pa.int64())],
                                  names=[*batch.schema.names, "part", "before"])

    kind = f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, n_tokens long, checkpoints binary, block binary"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The sort reads its input twice, so the blocks are coded before it.
    (stored(tokens.select("doc_id", "ids").mapInArrow(encode, kind), "coded-blocks")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(number, f"{kind}, part int, before long").write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token folder: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids``."""
    counts = np.array(spark.read.parquet(f"{path}/code").orderBy("id").collect(), np.int64).reshape(-1, 2)
    ids, lengths = counts[:, 0], counts[:, 1]

    def decode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        code = HuffmanCode(ids, lengths) if len(ids) else None
        for batch in text_batches(batches, text=3):
            sizes = batch.column(1).to_numpy()
            points = [np.frombuffer(p, "<u4") for p in batch.column(2).to_pylist()]
            found = code.decode(batch.column(3).to_pylist(), points, sizes).astype("<u4").tobytes() if code else b""
            edges = np.concatenate([[0], np.cumsum(sizes)]) * 4
            yield pa.record_batch([batch.column(0), batch.column(1), batch.column(4), batch.column(5),
                                   pa.array([found[a:b] for a, b in zip(edges, edges[1:])], pa.binary())],
                                  names=["doc_id", "n_tokens", "part", "before", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_id"].dataType.simpleString()
    decoded = (blocks.select("doc_id", "n_tokens", "checkpoints", "block", "part", "before")
               .mapInArrow(decode, f"doc_id {kind}, n_tokens long, part int, before long, ids binary"))
    # One row per written file, so the table of file starts is small whatever the corpus.
    files = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    return decoded.join(F.broadcast(files), "part").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's ids to token files and read them back.

    ``tokenizers`` is the folder of tokenizer files (default: ``TOKENIZER_DIR``).
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as model:
        tokens = stored(tokenised(documents(spark, folder), model.read()), "tokens")
    path = work_folder(spark, "token-files")
    write_token_files(tokens, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
