"""Which fields raw JSON lines really hold, and with which types of value."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.json_lines import parse_json_line

FIELD_TYPES = "array<struct<field: string, type: string>>"


def _types_in_python(line: Column) -> Column:
    """Fields and types by Python's parser, which keeps repeated keys and the form of long numbers."""
    @F.pandas_udf(FIELD_TYPES)
    def listed(lines: pd.Series) -> pd.Series:
        import json

        class Pairs(list):
            pass

        names = {str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null", Pairs: "object", list: "array"}

        def types(text: str | None) -> list[dict[str, str]] | None:
            if text is None:
                return None
            pairs = json.loads(text, object_pairs_hook=Pairs, parse_int=lambda _: 0, parse_float=lambda _: 0.0)
            found = {(key.encode("utf-8", "replace").decode(), names[type(value)]) for key, value in pairs}
            return [{"field": field, "type": kind} for field, kind in found]

        return lines.map(types)

    return listed(line)


def field_types(line: Column) -> Column:
    """The top-level fields of a line that is one JSON object, each with its value's type.

    Only lines with repeated keys or numbers beyond 64 bits are read in Python.
    """
    value = F.try_parse_json(line)
    plain = value.isNotNull() & ~line.rlike("[0-9]{19}")

    def kind(v: Column) -> Column:
        name = F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
        return (F.when(name == "STRING", "string").when(name == "BIGINT", "integer").when(name == "BOOLEAN", "boolean")
                .when(name == "VOID", "null").when(name == "OBJECT", "object").when(name == "ARRAY", "array").otherwise("decimal"))

    entries = F.map_entries(value.cast("map<string, variant>"))
    listed = F.transform(entries, lambda e: F.struct(e["key"].alias("field"), kind(e["value"]).alias("type")))
    return F.when(plain, listed).otherwise(_types_in_python(F.when(~plain, line)))


def field_counts(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Lines per field and type, with their first and last arrival; a null field counts all objects.

    Lines that are not one JSON object are left out.
    """
    objects = lines.where(parse_json_line(F.col("line"), schema)["_keys"].isNotNull())
    every = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("type")))
    found = objects.select("listed_at", field_types(F.col("line")).alias("found"))
    return (found.select("listed_at", F.inline(F.concat(every, "found"))).groupBy("field", "type")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("listed_at").alias("first_listed_at"),
                 F.max("listed_at").alias("last_listed_at")))


def field_profile(counts: DataFrame, schema: T.StructType) -> DataFrame:
    """The result of :func:`field_counts` with each field's share of all lines and whether ``schema`` declares it."""
    total = counts.where("field is null").select("lines").scalar()
    return counts.where("field is not null").select(
        "field", "type", F.col("field").isin(schema.fieldNames()).alias("declared"), "lines",
        (F.col("lines") / total).alias("share"), "first_listed_at", "last_listed_at")
