"""Laws the record counts obey on the stored tables, including the odd copy."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from streamtally.plans import records
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_dir(), request.param)


def test_whole_history_counts_add_up(spark, folder):
    total = spark.read.parquet(f"{folder}/zip_records.parquet").count()
    assert records.zip_counts(spark, folder).agg(F.sum("count")).first()[0] == total
