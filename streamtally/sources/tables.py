"""Stored Parquet tables, read in batch or as a stream of files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from streamtally.session import work_folder


# Longer than any file is old: a stream then reads late files however far they lie behind.
ANY_AGE = "36500d"


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path`` and the path in its form, on any storage that Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    files, at = file_system(spark, path)
    return files.exists(at) and files.getFileStatus(at).isDirectory()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a new table in the shared work folder, and read from there."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_parts(df: DataFrame, table: str, parts: Sequence[str]) -> None:
    """Write ``df`` into a lasting table, replacing only the partitions that it has rows for.

    Writing the same rows again therefore changes nothing.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(table)


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a stream: every file that lands under the name is new input.

    The schema is taken from the stored table, so the stream never infers one.
    A table stored as a folder of part files is watched itself; for one stored as
    a single file, which can't be watched, its folder is. Files of any age count.
    """
    table = f"{folder.rstrip('/')}/{name}.parquet"
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
