"""Time parsing and arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time with an optional fraction, and a zone
# that is either 'Z' or a numeric offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; null for anything that is not an instant.

    The zone is always explicit in the text, so the result is the same in any
    session time zone. Bad text never raises, even with ANSI mode on.
    """
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch, dropping any finer fraction."""
    return F.unix_millis(ts)


def floor_time(ts: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` from the epoch (UTC)."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def seconds_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
