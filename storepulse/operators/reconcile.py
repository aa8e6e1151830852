"""Reconciling two aggregate tables that should agree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(left: DataFrame, right: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Keys where the two tables disagree on any of ``values`` or where one
    side has no row.

    Keys match NULL to NULL.  The result has the keys, then ``left_<v>`` and
    ``right_<v>`` for every value; an absent side has NULL values.
    """
    l = left.select(*keys, *[F.col(v).alias(f"left_{v}") for v in values], F.lit(True).alias("_in_left"))
    r = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[F.col(v).alias(f"right_{v}") for v in values], F.lit(True).alias("_in_right")
    )
    on = reduce(lambda a, b: a & b, [l[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    joined = l.join(r, on, "full")
    differs = F.col("_in_left").isNull() | F.col("_in_right").isNull()
    for v in values:
        differs = differs | ~F.col(f"left_{v}").eqNullSafe(F.col(f"right_{v}"))
    return joined.filter(differs).select(
        *[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
        *[f"left_{v}" for v in values],
        *[f"right_{v}" for v in values],
    )
