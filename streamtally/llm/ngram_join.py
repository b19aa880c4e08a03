"""Groups of documents whose word n-grams overlap almost completely.

Two documents can only reach the wanted Jaccard similarity if they share one of
their few rarest n-grams. Those prefixes are joined instead of whole documents.
Candidates must also fit by length, by the n-grams' positions, and by how their
n-grams spread over hash ranges. Each pair left is then compared word by word.

Documents with equal n-grams form one class, compared once. In a large group of
near copies, all are first compared with the most typical one. Only pairs whose
members are still in different groups are looked at after that.

Texts made from one template may differ from each other by more than the limit,
yet share their rare n-grams. In such a crowd, an n-gram that a single member has
plays no part in any match. Members that are alike apart from those match the
same others, so one of them stands for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.bytehash import ByteHashes, mixed, word_table, words_of
from streamtally.llm.common import WHITE_SPACE, documents, maybe_in, stored, text_batches
from streamtally.llm.components import connected_components

SKETCH_BITS = 22
BLOCK_BITS = 16
BINS = 16

# Texts outside the main group of a rare n-gram from which on they are taken for a crowd.
# It decides how they are compared, not what is found.
CROWD = 30

# Documents for which a table of theirs gets one more task and file. A cluster's number of shuffle
# partitions may be far too high for them, and on local disks every file also costs a process or two.
DOCUMENTS_PER_TASK = 5_000


def ngram_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """Each text's distinct n-gram hashes, sorted; a shorter text is one n-gram."""
    data, starts, ends, owner = words_of([(t or "").encode() for t in texts], word_table(WHITE_SPACE.encode()))
    hashes, edges = ByteHashes(data), np.searchsorted(owner, np.arange(len(texts) + 1))
    found = mixed(hashes.of(starts[:max(len(starts) - n + 1, 0)], ends[n - 1:]))
    short = lambda a, b: mixed(hashes.of(starts[a:a + 1], ends[b - 1:b]))
    return [np.unique(found[a:b - n + 1]) if b - a >= n else short(a, b) if b > a else found[:0]
            for a, b in zip(edges, edges[1:])]


def ngram_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """In how many documents the n-grams occur, summed over all that share a slot.

    The table has a fixed number of slots. It serves to put rare n-grams first,
    where a rough count is enough.
    """
    size = 1 << BLOCK_BITS

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in text_batches(batches, text=0):
            slots = np.concatenate(ngram_sets(batch.column(0).to_pylist(), n)) >> np.uint64(64 - SKETCH_BITS)
            np.add.at(total, slots.astype(np.int64), np.uint32(1))
        yield pa.record_batch({"block": pa.array(range(len(total) // size), pa.int32()),
                               "counts": pa.array([b.tobytes() for b in total.reshape(-1, size)], pa.binary())})

    def add(batches: Iterator) -> Iterator:
        import pyarrow as pa

        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.uint32)
        yield pa.record_batch({"block": pa.array(list(sums), pa.int32()),
                               "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    kind = "block int, counts binary"
    blocks = docs.select("text").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).toArrow()
    total = np.zeros((1 << (SKETCH_BITS - BLOCK_BITS), size), np.uint32)
    for block, counts in zip(blocks["block"].to_pylist(), blocks["counts"].to_pylist()):
        total[block] = np.frombuffer(counts, np.uint32)
    return total.ravel()


def profiles(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: its n-grams' number, hash, spread over ``BINS`` ranges and rarest ones.

    ``rank`` is lowest for documents made of common n-grams, as the original in
    a group of edited copies is.
    """
    frequencies = docs.sparkSession.sparkContext.broadcast(ngram_frequencies(docs, n))

    def profile(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in text_batches(batches):
            sizes, classes, mixes, ranks, bins, prefixes = [], [], [], [], [], []
            for grams in ngram_sets(batch.column(1).to_pylist(), n):
                size = len(grams)
                counts = frequencies.value[(grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                # Without the rarest ones a document keeps fewer n-grams than any match must share.
                length = size - (percent * size + 99) // 100 + 1 if size else 0
                sizes.append(size)
                classes.append(int(mixed(np.array([np.bitwise_xor.reduce(mixed(grams)) + np.uint64(size)]))[0].view(np.int64)))
                mixes.append(int(np.bitwise_xor.reduce(grams).view(np.int64)))
                ranks.append(-float(np.log1p(counts).mean()) if size else 0.0)
                bins.append(np.bincount((grams & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS).tolist())
                prefixes.append(grams[np.lexsort((grams, counts))[:length]].view(np.int64))
            edges = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column(0), "size": pa.array(sizes, pa.int32()), "class": pa.array(classes, pa.int64()),
                "mix": pa.array(mixes, pa.int64()), "rank": pa.array(ranks, pa.float64()), "bins": pa.array(bins, pa.list_(pa.int32())),
                "prefix": pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(prefixes), pa.int64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        profile, f"doc_id {kind}, size int, class long, mix long, rank double, bins array<int>, prefix array<long>")


def stored_by_size(df: DataFrame, purpose: str, n_docs: int) -> DataFrame:
    """:func:`stored`, for a table that is shuffled and has a few rows for each of so many documents at most."""
    return stored(df.coalesce(1 + n_docs // DOCUMENTS_PER_TASK), purpose)


def crowd_members(docs: DataFrame, crowd: DataFrame, n: int, percent: int) -> DataFrame:
    """For each ``class`` of ``crowd``: how many n-grams it shares (``core``), and which class stands for it (``twin``).

    Classes with the same shared n-grams and the same size have the same ``twin`` if
    they match each other. Of two classes that don't match their like, neither matches the other.
    """
    def grams(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in text_batches(batches):
            sets = ngram_sets(batch.column(1).to_pylist(), n)
            yield pa.record_batch({"class": batch.column(0).take(pa.array(np.repeat(np.arange(len(sets)), list(map(len, sets))))),
                                   "gram": pa.array(np.concatenate(sets).view(np.int64))})

    texts = (docs.where(maybe_in(docs, "doc_id", crowd.select(F.col("doc").alias("doc_id"))))
             .join(crowd.select("class", F.col("doc").alias("doc_id")), "doc_id").select("class", "text"))
    own = (texts.mapInArrow(grams, "class long, gram long").groupBy("gram")
           .agg(F.min("class").alias("class"), F.max("class").alias("last")).where("class = last")
           .groupBy("class").agg(F.count("*").alias("own"), F.bit_xor("gram").alias("own_mix")))
    cores = crowd.join(own, "class", "left").select(
        "class", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("core"),
        F.col("mix").bitwiseXOR(F.coalesce("own_mix", F.lit(0))).alias("core_mix"))
    cores = stored_by_size(cores.withColumn("close", F.col("core") * (100 + percent) >= 2 * percent * F.col("size")),
                           "cores", crowd.count())
    twins = cores.where("close").groupBy("core_mix", "core", "size").agg(F.min("class").alias("twin"))
    return (cores.join(twins, ["core_mix", "core", "size"], "left")
            .select("class", "core", "close", F.when(F.col("close"), F.col("twin")).otherwise(F.col("class")).alias("twin")))


def may_match(a: str, b: str, percent: int) -> Column:
    """Whether two sizes, and the spread of two sets over the bins, allow the similarity."""
    total = F.col(f"{a}.size") + F.col(f"{b}.size")
    least = F.ceil(percent * total / (100 + percent))
    apart = F.aggregate(F.zip_with(f"{a}.bins", f"{b}.bins", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
    return (F.least(f"{a}.size", f"{b}.size") >= least) & (apart <= total - 2 * least)


def linked(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs of classes (``a``, ``b``) whose texts (``a_doc``, ``b_doc``) reach the similarity."""
    def compare(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def grams(text: str) -> set[tuple[bytes, ...]]:
            words = text.encode().lower().split()  # of bytes: only ASCII letters and white space count
            return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))}

        last, other = None, set()
        for batch in batches:
            same = []
            for one, two in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if two != last:
                    last, other = two, grams(two)
                own = grams(one)
                both = len(own & other)
                same.append(100 * both >= percent * (len(own) + len(other) - both))
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(same, pa.bool_()))

    ends = pairs.select(F.explode(F.array("a_doc", "b_doc")).alias("doc_id"))
    texts = docs.where(maybe_in(docs, "doc_id", ends)).select("doc_id", "text")
    one, two = texts.toDF("a_doc", "a_text"), texts.toDF("b_doc", "b_text")
    return (pairs.join(one, "a_doc").join(two, "b_doc").select("a", "b", "a_text", "b_text")
            .mapInArrow(compare, "a long, b long").distinct())


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked if their distinct ``n``-word shingles have a Jaccard
    similarity of ``percent`` or more. ``component_id`` is the smallest id that
    links lead to. White space separates words and A-Z count as lower case. A
    text with fewer words is one shingle; one without words is linked with
    nothing, nor is a null. Rows repeated as a whole fall into one group. An empty
    table gives an empty table. ``doc_id`` must name one text.
    """
    found = stored(profiles(docs, n, percent), "profiles")
    n_docs = found.count()
    full = found.where("size > 0")
    least = full.groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    classes = stored_by_size(full.join(least, ["class", "doc_id"]).dropDuplicates(["class"]).withColumnRenamed("doc_id", "doc"),
                             "classes", n_docs)
    grams = classes.select("class", "size", "rank", F.posexplode("prefix").alias("at", "gram"))
    repeated = grams.groupBy("gram").count().where("count > 1").select("gram")
    shared = stored_by_size(grams.join(repeated, "gram"), "prefixes", n_docs)
    facts = classes.select("class", "doc", "size", "bins")

    def checked(pairs: DataFrame) -> DataFrame:
        fitting = (pairs.join(facts.alias("x"), F.col("a") == F.col("x.class")).join(facts.alias("y"), F.col("b") == F.col("y.class"))
                   .where(may_match("x", "y", percent)))
        return stored(fitting.select("a", "b", F.col("x.doc").alias("a_doc"), F.col("y.doc").alias("b_doc")), "pairs")

    typical = shared.groupBy("gram").agg(F.min(F.struct("rank", "class"))["class"].alias("lead"))
    first = checked(shared.join(typical, "gram").where("class <> lead")
                    .select(F.col("class").alias("a"), F.col("lead").alias("b")).distinct())
    links = stored_by_size(linked(first, docs, n, percent), "links", n_docs)

    roots = connected_components(links)
    grouped = (shared.join(roots, F.col("class") == F.col("node"), "left")
               .select("gram", "class", "size", "at", F.coalesce("root", "class").alias("root")))
    lead_roots = (typical.join(roots, F.col("lead") == F.col("node"), "left")
                  .select("gram", F.coalesce("root", "lead").alias("lead_root")))
    placed = stored_by_size(grouped.join(lead_roots, "gram"), "grouped", n_docs)
    crowded = stored_by_size(placed.where("root <> lead_root").groupBy("gram").count().where(F.col("count") > CROWD)
                             .select("gram", F.lit(True).alias("crowded")), "crowded", n_docs)
    crowd = placed.join(crowded, "gram", "left_semi").select("class").distinct()
    crowd = stored_by_size(classes.join(crowd, "class").select("class", "doc", "size", "mix"), "crowd", n_docs)
    members = stored_by_size(crowd_members(docs, crowd, n, percent), "members", n_docs)
    twins = linked(checked(members.where("class <> twin").select(F.col("class").alias("a"), F.col("twin").alias("b"))),
                   docs, n, percent)

    # In a crowd, twins stand for their like, and a match needs a member that matches its like.
    compared = stored_by_size(placed.join(crowded, "gram", "left").join(members, "class", "left")
                              .where("crowded is null or class = twin")
                              .select("gram", "class", "size", "at", "root", "lead_root",
                                      F.when(F.col("crowded"), F.col("core")).otherwise(F.col("size")).alias("core"),
                                      (F.col("crowded").isNull() | F.col("close")).alias("close")), "compared", n_docs)
    partners = F.when(F.col("close"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    x, y = compared.where("root <> lead_root").withColumn("partner", F.explode(partners)).alias("x"), compared.alias("y")
    total = F.col("x.size") + F.col("y.size")
    # Holds for the first n-gram that a matching pair shares: nothing ahead of it is in common.
    most = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"), "x.core", "y.core")
    second = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.partner") == F.col("y.close"))
                    & (F.col("x.root") != F.col("y.root"))
                    & ((F.col("y.root") == F.col("y.lead_root")) | (F.col("x.class") < F.col("y.class")))
                    & (F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent)
                    & (most * (100 + percent) >= total * percent))
    pairs = second.select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct()
    done = first.select("a", "b").union(first.select("b", "a"))
    rest = linked(checked(pairs.join(done, ["a", "b"], "left_anti")), docs, n, percent)

    roots = connected_components(stored_by_size(links.union(twins).union(rest), "links", n_docs))
    placed = (found.join(roots, (F.col("class") == F.col("node")) & (F.col("size") > 0), "left")
               .select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("root", "class").alias("root")))
    firsts = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    return placed.join(firsts, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id")
    ).coalesce(1 + n_docs // DOCUMENTS_PER_TASK)


def ngram_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: 3-word shingles, 90 % in common."""
    return similar_groups(documents(spark, folder), 3, 90)
