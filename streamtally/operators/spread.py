"""Tasks by the size of a table, where a step holds or sorts a task's rows in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 1_000_000


def dealt_by_size(df: DataFrame, rows: int, by: Sequence[str | Column], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df``, which has about so many ``rows``, dealt out by the columns ``by`` to enough tasks.

    Neither the size of stored files nor the session's number of shuffle partitions
    then decides how much a task has to hold. A small table stays as it is.
    """
    tasks = rows // rows_per_task
    return df if tasks < 2 else df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *by)
