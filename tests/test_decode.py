"""Line decoding checked against a direct Python decoder, on regular and odd tables,
and on small made-up lines covering each edge case."""

import os

import pytest

from streamtally.plans.records import decode_zip_lines, zip_line_decode_stats
from tests import brute
from tests.compare import same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_direct_decoder(spark, folder):
    path = os.path.join(data_dir(), folder)
    lines = spark.read.parquet(f"{path}/zip_lines.parquet").select("file_name", "line_no", "line").collect()
    want = []
    for r in lines:
        if brute.is_blank(r.line):
            continue
        fields, corrupt, *_ = brute.decode_line(r.line)
        want.append((r.file_name, r.line_no, *[fields[k] for k in brute.DECLARED], corrupt))
    got = decode_zip_lines(spark, path).collect()
    ok, why = same_rows(got, want)
    assert ok, why


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_stats_match_direct_decoder(spark, folder):
    path = os.path.join(data_dir(), folder)
    lines = spark.read.parquet(f"{path}/zip_lines.parquet").select("file_name", "line").collect()
    per = {}
    for r in lines:
        s = per.setdefault(r.file_name, [0, 0, 0, 0, 0, 0])
        s[0] += 1
        if brute.is_blank(r.line):
            s[1] += 1
            continue
        _, _, malformed, mistyped, undeclared = brute.decode_line(r.line)
        s[2] += malformed
        if not malformed:
            s[3] += mistyped
            s[4] += undeclared
            s[5] += not mistyped and not undeclared
    want = [(f, *v) for f, v in per.items()]
    ok, why = same_rows(zip_line_decode_stats(spark, path).collect(), want)
    assert ok, why


# Made-up lines, one per decoding case.
CASES = [
    ('{"RecordNumber":1,"Zipcode":501,"Lat":1.50,"Decommisioned":false,"extra":3}',
     (1, "501", "1.50", "false"), False),
    ('{"RecordNumber":"oops","Zipcode":"00501"}', (None, "00501", None, None), True),
    ("{broken", (None, None, None, None), True),
    ('﻿{"RecordNumber":7}', (None, None, None, None), True),
    ('{"RecordNumber":4}\r', (4, None, None, None), False),
    ('  {"RecordNumber":5,"zipcode":7}  ', (5, None, None, None), False),
    ('{"RecordNumber":6,"Zipcode":{"a": 1},"Lat":1e2}', (6, '{"a": 1}', "1e2", None), False),
    ('{"RecordNumber":11,"Zipcode":"1.50","Lat":-0,"Decommisioned":[1, 2]}', (11, "1.50", "-0", "[1, 2]"), False),
    ('{"RecordNumber":12,"Zipcode":0.0001,"Lat":12345678.5,"Decommisioned":0.12345678901234567}',
     (12, "0.0001", "12345678.5", "0.12345678901234567"), False),
    ('{"RecordNumber":13,"Zipcode":"a:1.50","Lat":17.96,"Decommisioned":1E+2}', (13, "a:1.50", "17.96", "1E+2"), False),
    ('{"RecordNumber":3000000000,"Zipcode":9}', (None, "9", None, None), True),
    ('{"RecordNumber":8,"City":"Caf\\u00e9 "}', (8, None, None, None), False),
    ('[{"RecordNumber":10}]', (None, None, None, None), True),
]
