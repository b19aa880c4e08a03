"""Postal records as facts about places: the current directory, city spellings and surges."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.time import floor_time
from streamtally.operators.spread import ROWS_PER_TASK, dealt_by_size

HOUR = 3600


def latest_versions(records: DataFrame, key: str, fields: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The latest row per ``key`` by the producer's clock, and how many contents it has had.

    Equal contents are merged first, so a key that is delivered over and over is
    never held by a single task. Merging sorts a task's rows, and a stored file may hold
    very many, so those of a large table are first dealt out by ``rows_per_task``.
    Neighbouring lines stay together, since they compress well.
    """
    lines = F.floor(F.col("line_no") / F.lit(1000))
    records = dealt_by_size(records, records.count(), ["file_name", lines], rows_per_task)
    order = F.struct("file_time", "listed_at", "file_name", "line_no")
    contents = records.where(F.col(key).isNotNull()).groupBy(key, *fields).agg(F.max(order).alias("at"))
    newest = contents.groupBy(key).agg(F.max_by(F.struct("at", *fields), "at").alias("row"), F.count(F.lit(1)).alias("versions"))
    return newest.select(key, *[F.col("row")[f].alias(f) for f in fields], F.col("row.at.file_time").alias("as_of"), "versions")


def unique_records(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Each distinct record once, with its first arrival and its number of copies."""
    return lines.groupBy(*fields).agg(F.min("listed_at").alias("first_listed_at"), F.count(F.lit(1)).alias("copies"))


def surge_hours(records: DataFrame, key: str, time: str) -> DataFrame:
    """Hours in which a key has far more rows than its hourly mean of the day before.

    "Far more" is three standard deviations of a Poisson count. The table's first
    day has no day before it and is left out.
    """
    hours = records.groupBy(floor_time(F.col(time), HOUR).alias("hour_start"), key).agg(F.count(F.lit(1)).alias("count"))
    day_before = Window.partitionBy(key).orderBy(F.unix_seconds("hour_start")).rangeBetween(-24 * HOUR, -1)
    expected = F.greatest(F.coalesce(F.sum("count").over(day_before), F.lit(0)) / F.lit(24.0), F.lit(1.0))
    start = records.agg((floor_time(F.min(time), HOUR) + F.expr("INTERVAL 24 HOURS")).alias("start")).scalar()
    return (hours.select("hour_start", key, "count", expected.alias("expected"))
            .where((F.col("count") > F.col("expected") + 3 * F.sqrt("expected")) & (F.col("hour_start") >= start)))


def plain_name(name: str) -> str:
    """``name`` without accents, letter case and outer white space."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return unicodedata.normalize("NFC", letters.casefold()).strip()


def name_counts(records: DataFrame, column: str, out: str) -> DataFrame:
    """Rows per plain name, its different spellings, and the rows outside the commonest one.

    Only distinct spellings pass through Python.
    """
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name, na_action="ignore")

    spellings = records.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy(plain(column).alias(out)).agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("spellings"), (F.sum("n") - F.max("n")).alias("split_rows"))
