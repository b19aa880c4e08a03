from pyspark.sql import functions as F

from streamtally.llm.curve_shards import hilbert_shards, write_shards
from streamtally.session import work_folder


def test_files_hold_runs_of_slots_and_narrow_ranges(spark):
    rows = spark.range(4096).selectExpr("id", "int(id % 64) x", "int(id div 64) y")
    sharded, path = hilbert_shards(rows, ("x", "y"), 4, "id", bits=3), work_folder(spark, "shards") + "/table"
    write_shards(sharded, path)
    written = spark.read.parquet(path)
    assert written.select(sharded.columns).exceptAll(sharded).isEmpty() and written.count() == 4096
    files = written.groupBy(F.input_file_name()).agg(
        F.count("*").alias("n"), (F.max("slot") - F.min("slot") + 1).alias("run"),
        ((F.max("x") - F.min("x") + 1) * (F.max("y") - F.min("y") + 1)).alias("area")).collect()
    assert all(f.n == f.run for f in files)
    # A quarter of the rows along the curve is a quarter of the square, but for cells on its edge.
    assert all(f.area <= 4096 / 2 for f in files)
