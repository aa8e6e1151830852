"""Keep the latest row per key.

Ranking with ``row_number() = 1`` lets Spark insert a partial top-1 limit
before the shuffle, so a hot key (for example every answer without an order
number) sends one row per map task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame,
    keys: Sequence[Column],
    order: Sequence[Column],
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (descending, NULLs last).

    ``tie_breakers`` (default: every column) complete the order so the pick
    is the same on every run and partitioning, even between rows that tie on
    ``order``.  Rows identical in all columns are interchangeable.
    """
    cols = list(df.columns) if tie_breakers is None else list(tie_breakers)
    ordering = [o.desc_nulls_last() for o in order] + [F.col(c).desc_nulls_last() for c in cols]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
