"""Schema-directed reading of record files and progress logs written by
older and newer engines (all lines made up for the test)."""

import json
import os
import time

from pyspark.sql import types as T

from streamtally.operators.progress import flatten_progress
from streamtally.sources.progress_log import read_progress, write_progress_log
from streamtally.sources.tables import read_table_stream

SCHEMA = T.StructType([T.StructField("id", T.IntegerType())]
                      + [T.StructField(n, T.StringType()) for n in ("k", "x", "b", "_corrupt_record")])


def _report(offset_key, batch, rows):
    return {"id": "q", "runId": "r", "name": None, "timestamp": f"2026-03-02T10:0{batch}:00.000Z",
            "batchId": batch, "numInputRows": rows, "inputRowsPerSecond": 1.5, "processedRowsPerSecond": "NaN",
            "durationMs": {offset_key: 7, "addBatch": 3, "triggerExecution": 12},
            "eventTime": {"watermark": "1970-01-01T00:00:00.000Z"},
            "stateOperators": [], "sources": [{"description": "src", "startOffset": None,
                                                "endOffset": '{"logOffset":0}', "numInputRows": rows}],
            "sink": {"description": "sink", "numOutputRows": -1}}


def test_progress_logs_of_both_engine_layouts(spark, tmp_path):
    older = json.dumps(_report("getOffset", 0, 5)).replace('"NaN"', "NaN")
    newer = json.dumps(_report("latestOffset", 1, 0) | {"extraField": {"nested": 1}})
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "a.json").write_text(older + "\n" + newer + "\n" + "{truncated\n")
    rows = {r.batch_id: r for r in flatten_progress(read_progress(spark, str(tmp_path / "log"))).collect()}
    assert rows[0].offset_ms == 7 and rows[1].offset_ms == 7
    assert rows[0].processed_rows_per_second != rows[0].processed_rows_per_second
    assert rows[0].state_rows_total is None and rows[0].event_time_watermark == "1970-01-01T00:00:00.000Z"
    copy = tmp_path / "copy"
    write_progress_log(read_progress(spark, str(tmp_path / "log")).where("batchId IS NOT NULL"), str(copy))
    again = {r.batch_id: r for r in flatten_progress(read_progress(spark, str(copy))).collect()}
    assert set(again) == {0, 1} and again[1].offset_ms == 7


def test_table_of_part_files_streams_whole(spark, tmp_path):
    spark.range(90).repartition(3).write.parquet(str(tmp_path / "numbers.parquet"))
    stream = read_table_stream(spark, str(tmp_path), "numbers")
    query = (stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint"))
             .trigger(availableNow=True).start(str(tmp_path / "out")))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 90
