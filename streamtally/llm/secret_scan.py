"""Search for credentials in every version of every file, each content scanned once.

Versions are content-addressed: the SHA-256 of a text names its blob. A ledger
records which rule versions each blob has been scanned with and what they found.
An update scans only pairs of blob and rule version that the ledger lacks, so a
new rule rescans old blobs for that rule alone. Findings are joined back to all
paths that ever held the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import documents
from streamtally.session import work_folder


@dataclass(frozen=True)
class SecretRule:
    """One kind of secret: matches of ``pattern`` whose ``group`` has ``min_chars`` characters.

    ``hint`` is a cheaper pattern without which a text can't match. Raise
    ``version`` whenever a field changes.
    """
    kind: str
    pattern: str
    min_chars: int
    group: int = 0
    hint: str = ""
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               6, group=2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20, hint="AKIA"),
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 24),
    SecretRule("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1, hint="PRIVATE KEY"),
)


SPANS = "array<struct<start:int,order:int,kind:string,end:int,rule:string>>"


def rule_spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Array of (start, order, kind, end, rule) of the rule's matches, in code points; ``rule`` is its key.

    The text is split at the matches; the lengths of what lies between and of
    the matches add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
    pieces = F.arrays_zip(between.alias("gap"), found.alias("match"), tested.alias("tested"))
    none = F.array().cast(SPANS)
    start = lambda s, p: s["at"] + F.length(p["gap"])
    placed = F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda s, p: F.struct(
            (start(s, p) + F.length(p["match"])).alias("at"),
            F.when(F.length(p["tested"]) >= rule.min_chars, F.concat(s["spans"], F.array(F.struct(
                start(s, p).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                (start(s, p) + F.length(p["match"])).alias("end"), F.lit(rule.key).alias("rule"))))).otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"])
    hinted = text.contains(rule.hint) if rule.hint else F.lit(True)
    return F.when(hinted & text.rlike(rule.pattern), placed).otherwise(none)


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> None:
    """Scan what is new in ``versions`` (``path``, ``text``) and append it to the ledger table.

    The ledger is a Parquet folder of (``blob``, ``rules``, ``spans``). A null
    text counts as an empty one. Repeated paths and texts are scanned once. Texts
    with a null path are scanned like all others.
    """
    spark = versions.sparkSession
    keys = F.array(*[F.lit(r.key) for r in rules])
    blobs = versions.select(F.col("path").alias("_path"), blob_id(F.col("text")).alias("blob"))
    sources = blobs.groupBy("blob").agg(F.min("_path").alias("_path"))
    known = read_ledger(spark, ledger)
    if known is not None:
        seen = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        sources = (sources.join(seen, "blob", "left")
                   .withColumn("rules", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))))
                   .where(F.size("rules") > 0).drop("seen"))
    else:
        sources = sources.withColumn("rules", keys)
    texts = versions.select(F.col("path").alias("_own"), blob_id(F.col("text")).alias("_blob"), F.coalesce("text", F.lit("")).alias("_text"))
    # One path leads to one text of each blob, also where a path has very many versions.
    todo = (sources.join(texts, F.col("_path").eqNullSafe(F.col("_own")) & (F.col("blob") == F.col("_blob")))
            .select("blob", "_path", "rules", "_text").dropDuplicates(["blob", "_path"]))
    spans = F.concat(*[F.when(F.array_contains("rules", r.key), rule_spans(F.col("_text"), r, i))
                       .otherwise(F.array()) for i, r in enumerate(rules)])
    todo.select("blob", "rules", F.array_sort(spans).alias("spans")).write.mode("append").parquet(ledger)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The ledger table, or None before its first update."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.parquet(ledger)


def findings(versions: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Every version (``path``, ``blob``) with the ``spans`` that the current rules found in it.

    What earlier versions of a rule found stays in the ledger and isn't returned.
    """
    kinds = F.array(*[F.lit(r.key) for r in rules])
    current = F.filter("spans", lambda s: F.array_contains(kinds, s["rule"]))
    found = (read_ledger(versions.sparkSession, ledger).select("blob", current.alias("spans")).where(F.size("spans") > 0)
             .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")))
    return versions.select("path", blob_id(F.col("text")).alias("blob")).join(found, "blob", "left")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many secrets of each kind it holds and where."""
    versions = documents(spark, folder).select(F.col("doc_id").alias("path"), "text")
    ledger = work_folder(spark, "secret-ledger")
    update_ledger(versions, ledger)
    base = ("assign", "access", "hex")
    spans = F.coalesce("spans", F.array().cast(SPANS))
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
    return findings(versions, ledger).select(
        F.col("path").alias("doc_id"), *[count(k).alias(f"n_{k}") for k in base],
        F.sha2(listed(F.filter(spans, lambda x: x["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(spans).alias("spans"), count("key_block").alias("n_key_block"))
