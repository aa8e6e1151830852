"""Consecutive numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import stored


def numbered(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with each row's ``position`` (from 0) within its ``group`` by
    the columns ``order`` (NULL first), and the group's size ``group_rows``.

    ``group`` must not be NULL; rows equal in all of ``order`` take their
    numbers in any order.  The rows are sorted across tasks as a whole, so a
    group that holds most of them is spread too; only one row per task and
    group is summed up to find where each task's numbers begin.
    """
    sort = [group, *order]
    placed = stored(
        df.repartitionByRange(*sort).sortWithinPartitions(*sort).select(
            "*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row")
        ),
        "numbered",
    )
    own = Window.partitionBy("_group")
    tasks = placed.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_of")).agg(
        F.count("*").alias("_rows"), F.min("_row").alias("_first")
    ).select("_group", "_of", "_first", (F.sum("_rows").over(own.orderBy("_of")) - F.col("_rows")).alias("_before"), F.sum("_rows").over(own).alias("group_rows"))
    joined = placed.join(tasks, (F.col(group) == F.col("_group")) & (F.col("_task") == F.col("_of")))
    return joined.select(*df.columns, (F.col("_row") - F.col("_first") + F.col("_before")).alias("position"), "group_rows")
