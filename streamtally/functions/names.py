"""Metric name normalisation as done by a metrics exporter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a metric name may keep; every maximal run of anything else
# (dots, blanks, brackets, non-ASCII letters) becomes a single underscore.
UNSAFE_RUN = r"[^a-zA-Z0-9:]+"


def normalize_metric_name(name: Column) -> Column:
    """Lower-case the name after turning each run of unsafe characters into '_'."""
    return F.lower(F.regexp_replace(name, UNSAFE_RUN, "_"))
