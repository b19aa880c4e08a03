"""Key quality: raw-text keys that name the same code.

Counts compare keys as stored text, so ' 736' and '00736' are counted apart
from '736'. This shows how much each code is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A numeric key: digits with optional surrounding white space.
NUMERIC_KEY = r"^\s*[0-9]+\s*$"


def canonical_code(key: Column) -> Column:
    """A numeric key without surrounding white space and leading zeros; other keys unchanged."""
    digits = F.regexp_replace(key, r"^\s*0*([0-9]+?)\s*$", "$1")
    return F.when(key.rlike(NUMERIC_KEY), digits).otherwise(key)


def bare_code(key: Column) -> Column:
    """A key without outer blanks, then without leading zeros, whatever else it holds."""
    return F.ltrim(F.trim(key), F.lit("0"))


def states_of_codes(records: DataFrame, key: str = "Zipcode", state: str = "State") -> DataFrame:
    """The state (``state``) that most rows of each bare ``code`` carry; on a tie the least text."""
    counts = (records.where(F.col(key).isNotNull() & F.col(state).isNotNull())
              .groupBy(bare_code(F.col(key)).alias("code"), F.col(state).alias("state")).agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("code").agg(F.min_by("state", F.struct(-F.col("n"), "state")).alias("state"))


def key_variants(records: DataFrame, key: str = "Zipcode") -> DataFrame:
    """Codes written in more than one way: variants, rows, and rows not in canonical form."""
    per_variant = (records.where(F.col(key).isNotNull())
                   .groupBy(canonical_code(F.col(key)).alias("code"), F.col(key).alias("_raw"))
                   .agg(F.count(F.lit(1)).alias("_rows")))
    return (per_variant.groupBy("code").agg(
                F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("_raw") != F.col("code"), F.col("_rows"))),
                           F.lit(0).cast("long")).alias("off_canonical_rows"))
            .where(F.col("variants") > 1))
