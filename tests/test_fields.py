import os

from pyspark.sql import functions as F

from streamtally.operators.fields import field_counts, field_profile
from streamtally.plans import records
from streamtally.schemas import POSTAL_SCHEMA
from tests.conftest import data_dir

# Made-up lines: repeated keys, long and odd numbers, nested values, and lines that are not one object.
LINES = ['{"Zipcode": "1", "zipcode": 1}', '{"Zipcode": 2, "Zipcode": 3, "Zipcode": "x"}', '{"n": 123456789012345678901234567890}',
         '{"n": 1.0, "o": {"a": [1]}, "a": [], "z": null, "b": true}\r', '{"n": -1e2}', '{"n": -0, "": 5}', '{"caf\\u00e9": 1.50}',
         '{"o": {"a": 1, "a": 2}}', '{"n": NaN}', "{'o': {'a': 1, 'a': 2}}", '{}', '[1]', '{"n": 1', "{'n': 1}", "", None, '{"n": 12345678901234567890.5}']


def test_types_of_values(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string").withColumn("listed_at", F.timestamp_seconds(F.lit(5)))
    found = field_profile(field_counts(lines, POSTAL_SCHEMA), POSTAL_SCHEMA).collect()
    assert {(r.field, r.type): r.lines for r in found} == {
        ("Zipcode", "string"): 2, ("Zipcode", "integer"): 1, ("zipcode", "integer"): 1, ("n", "integer"): 2, ("n", "decimal"): 3,
        ("o", "object"): 2, ("a", "array"): 1, ("z", "null"): 1, ("b", "boolean"): 1, ("", "integer"): 1, ("café", "decimal"): 1}
    assert {r.field for r in found if r.declared} == {"Zipcode"} and {r.share for r in found if r.field == "n"} == {0.2, 0.3}


def test_no_lines(spark):
    assert field_profile(field_counts(spark.createDataFrame([], "line string, listed_at timestamp"), POSTAL_SCHEMA),
                         POSTAL_SCHEMA).isEmpty()


def test_declared_fields_stand_in_most_lines(spark):
    found = records.raw_field_profile(spark, os.path.join(data_dir(), "sf0.01"))
    per_field = found.where("declared").groupBy("field").agg(F.sum("share").alias("share")).collect()
    assert {r.field for r in per_field} == set(POSTAL_SCHEMA.fieldNames()) and all(r.share > 0.5 for r in per_field)
