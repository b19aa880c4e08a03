"""Quality rules whose cutoffs keep the share of wrongly rejected documents low.

Each rule measures one kind of junk and rejects documents above a cutoff. The
cutoffs come from labelled documents, one set per stratum (language): the
strictest cutoff is taken for which an exact binomial test shows that at most
``max_loss`` of the good documents are lost. The allowed loss is divided by the
number of rules, and the allowed error by the number of rules and strata, so that
the promise holds for all of them at once. A rule's cutoffs are tested from the
loosest on until one fails, which needs no further division.

Small strata can't prove so low a loss, even where no good document is lost. They
take the strictest cutoff that loses none of their good labels, if these are
enough to prove a loss of at most ``small_loss``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.common import WORD, documents, stored
from streamtally.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``score`` (SQL over the measures) is above the cutoff."""
    name: str
    score: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols", "n_symbols / n_words", (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9)),
    Rule("shouting", "n_shouts / n_words", (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 0.8, 1.2, 1.8)),
    Rule("repeats", "n_repeat_words / n_words", (0.02, 0.05, 0.08, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4)),
)


def removed(text: Column, characters: str) -> Column:
    """How many of these characters the text has."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_words(hashes: Column, n_words: Column) -> Column:
    """Words in 3-word windows that occur twice or more, from the windows' hashes.

    Sorting brings equal windows together. The starts of the repeated ones, in
    order, then add up to three words each, less where they overlap.
    """
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(sorted_windows: Column) -> Column:
        before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), sorted_windows)
        after = F.concat(F.slice(sorted_windows, 2, n_words), F.array(F.lit(None).cast("struct<h:bigint,i:int>")))
        near = F.arrays_zip(before.alias("b"), sorted_windows.alias("w"), after.alias("a"))
        same = F.filter(near, lambda x: x["w"].isNotNull() & (x["w"]["h"].eqNullSafe(x["b"]["h"])
                                                              | x["w"]["h"].eqNullSafe(x["a"]["h"])))
        return F.array_sort(F.transform(same, lambda x: x["w"]["i"]))

    covered = F.aggregate(
        F.transform(F.array(placed), starts)[0], F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"])
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)


def text_measures(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the counts that the rules use; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select(*keep, text.alias("_text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"))
    triples = F.arrays_zip(F.col("_words").alias("a"), F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))).alias("b"),
                           F.slice("_words", 3, F.greatest(F.size("_words"), F.lit(1))).alias("c"))
    hashes = F.transform(F.slice(triples, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
                         lambda t: F.xxhash64(t["a"], t["b"], t["c"]))
    lines = F.filter(F.split("_text", "\n", -1), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    counted = words.select(
        *keep, F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        removed(F.col("_text"), SYMBOLS).alias("n_symbols"), removed(F.col("_text"), "!").alias("n_shouts"),
        lines.alias("_lines"), hashes.alias("_hashes"))
    return counted.select(
        *keep, "n_words", "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_hashes"), F.greatest(F.col("n_words").cast("int"), F.lit(1))).cast("long").alias("n_repeat_words"),
        "n_shouts")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x of 1 or more (Stirling's series at x + 8)."""
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    shift = sum((F.log(x + i) for i in range(8)), F.lit(0.0))
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + series - shift


def binomial_tail(lost: Column, good: Column, rate: float) -> Column:
    """Chance of ``lost`` or fewer losses among ``good`` documents at this loss rate.

    Only meant for counts at or below the expected one, where the terms fall off
    from ``lost`` downwards; terms too small to matter are left out.
    """
    n, k = good.cast("double"), lost.cast("double")
    log_top = (log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)
               + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate)))
    terms = F.least(lost, (60 + 12 * F.sqrt(n * rate)).cast("long"))
    below = F.aggregate(
        F.sequence(F.lit(0).cast("long"), terms),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, i: F.struct((s["term"] * (k - i) / (n - k + i + 1) * ((1 - rate) / rate)).alias("term"),
                              (s["sum"] + s["term"]).alias("sum")),
        lambda s: s["sum"])
    return F.when(k > n * rate, 1.0).otherwise(F.exp(log_top) * below)


def _scores(rules: tuple[Rule, ...]) -> Column:
    """Per rule, the number of its cutoffs that the document exceeds."""
    return F.array(*[F.struct(F.lit(r.name).alias("rule"), sum(
        (F.coalesce((F.expr(r.score) > c).cast("int"), F.lit(0)) for c in r.cutoffs), F.lit(0)).alias("level"))
        for r in rules])


def controlled_levels(measures: DataFrame, labels: DataFrame, stratum: str, rules: tuple[Rule, ...] = RULES,
                      max_loss: float = 0.01, max_error: float = 0.05, small_loss: float = 0.06) -> DataFrame:
    """Per stratum and rule, the level from which documents are rejected.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). Documents that fail the
    base limits take no part. A stratum with too few labels gets no row: with three
    rules and four strata, one with fewer than 272 good ones.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    counts = (measures.where(~base_failed() & F.col(stratum).isNotNull()).join(good, "doc_id")
              .select(F.col(stratum).alias("stratum"), F.explode(_scores(rules)).alias("s"))
              .groupBy("stratum", "s.rule").agg(
                  F.count(F.lit(1)).alias("good"),
                  *[F.count_if(F.col("s.level") >= n).alias(f"lost{n}")
                    for n in range(1, 1 + max(len(r.cutoffs) for r in rules))]))
    levels = F.array(*[F.struct(F.lit(n).alias("level"), F.col(f"lost{n}").alias("lost"))
                       for n in range(1, 1 + max(len(r.cutoffs) for r in rules))])
    error = max_error / F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    tested = (counts.select("stratum", "rule", "good", levels.alias("levels")).withColumn("error", error)
              .select("stratum", "rule", "good", "error", F.explode("levels").alias("l"))
              .where((binomial_tail(F.col("l.lost"), F.col("good"), max_loss / len(rules)) <= F.col("error"))
                     | ((F.col("l.lost") == 0) & (F.pow(F.lit(1 - small_loss / len(rules)), "good") <= F.col("error")))))
    # Stricter cutoffs lose more, so all looser ones than the strictest that passes have passed too.
    return tested.groupBy("stratum", "rule").agg(F.min("l.level").alias("level"))


def apply_rules(measures: DataFrame, levels: DataFrame, stratum: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measures`` plus ``base_failed`` and ``kept``.

    A document is kept if it passes the base limits and every rule of its
    stratum. Strata without cutoffs, null ones included, reject nothing more.
    """
    by_stratum = levels.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "level"))).alias("_levels"))
    joined = measures.join(by_stratum, measures[stratum] == by_stratum["stratum"], "left").drop("stratum")
    hit = F.exists(_scores(rules), lambda s: F.coalesce(s["level"] >= F.col("_levels")[s["rule"]], F.lit(False)))
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~hit).drop("_levels")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its ``doc_id``, measures, ``base_failed`` and ``kept``.

    Cutoffs come from the labels, per language. Repeated rows are judged one by
    one, further columns are ignored, and an empty table gives an empty table.
    """
    measures = stored(text_measures(docs, ("doc_id", "lang")), "measures")
    return apply_rules(measures, stored(controlled_levels(measures, labels, "lang"), "levels"), "lang")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    judged = judge_documents(documents(spark, folder), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_shouts", "lang")
