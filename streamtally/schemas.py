"""Declared schemas. Inputs are always read under these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 declared fields of a postal record, in their declared order. The
# spelling "Decommisioned" is part of the record format.
POSTAL_FIELDS: tuple[str, ...] = (
    "RecordNumber", "Zipcode", "ZipCodeType", "City", "State", "LocationType",
    "Lat", "Long", "Xaxis", "Yaxis", "Zaxis", "WorldRegion", "Country",
    "LocationText", "Location", "Decommisioned",
)

POSTAL_SCHEMA = T.StructType(
    [T.StructField("RecordNumber", T.IntegerType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in POSTAL_FIELDS[1:]]
)

_STATE_OPERATOR = T.StructType([
    T.StructField("numRowsTotal", T.LongType()),
    T.StructField("numRowsUpdated", T.LongType()),
    T.StructField("memoryUsedBytes", T.LongType()),
    T.StructField("customMetrics", T.MapType(T.StringType(), T.LongType())),
])

_SOURCE = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("startOffset", T.StringType()),
    T.StructField("endOffset", T.StringType()),
    T.StructField("numInputRows", T.LongType()),
    T.StructField("processedRowsPerSecond", T.DoubleType()),
])

# One progress record per micro-batch report, nested as the streaming engine
# writes it. Offsets stay raw JSON text because their shape depends on the source.
PROGRESS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("runId", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("batchId", T.LongType()),
    T.StructField("numInputRows", T.LongType()),
    T.StructField("inputRowsPerSecond", T.DoubleType()),
    T.StructField("processedRowsPerSecond", T.DoubleType()),
    T.StructField("durationMs", T.MapType(T.StringType(), T.LongType())),
    T.StructField("eventTime", T.MapType(T.StringType(), T.StringType())),
    T.StructField("stateOperators", T.ArrayType(_STATE_OPERATOR)),
    T.StructField("sources", T.ArrayType(_SOURCE)),
    T.StructField("sink", T.StructType([
        T.StructField("description", T.StringType()),
        T.StructField("numOutputRows", T.LongType()),
    ])),
])

METRIC_SAMPLE_SCHEMA = T.StructType([
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("instance", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("attribute", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

def window_count_schema(keys: tuple[str, ...] | list[str]) -> T.StructType:
    """Schema of a flat windowed-count table keyed by ``keys``."""
    return T.StructType(
        [T.StructField("window_start", T.TimestampType()),
         T.StructField("window_end", T.TimestampType())]
        + [T.StructField(k, T.StringType()) for k in keys]
        + [T.StructField("count", T.LongType())]
    )
