"""Numeric value helpers for rates and meters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """The value when it is a finite number, else null (NaN and infinities drop)."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def truncated_rate(value: Column) -> Column:
    """A rate truncated toward zero to a whole number; null, NaN and infinity give 0.

    This is how a meter that only accepts whole marks records a fractional rate:
    0.9 rows per second adds nothing.
    """
    return F.coalesce(finite_or_null(value).try_cast("long"), F.lit(0).cast("long"))
