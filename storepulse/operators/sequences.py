"""Consecutive pairs in per-entity sequences, without one task per entity.

A sequence is cut into one chunk per (entity, day).  Pairs inside a chunk
come from ``lag`` over that chunk only; pairs across chunks link each
chunk's last element to the next chunk's first.  A very active entity (the
till's placeholder customer) is therefore spread over as many tasks as it
has days, and the cross-chunk window holds one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(units: DataFrame, entity: str, day: str, order: list[str], payload: list[str]) -> DataFrame:
    """``entity`` + ``from_<c>``/``to_<c>`` for every payload column ``c``,
    one row per pair of consecutive elements.

    Elements are ordered by ``day`` then ``order`` (which must make the
    order total within a day).
    """
    cols = [*order, *[c for c in payload if c not in order]]
    element = F.struct(*[F.col(c) for c in cols])
    within = Window.partitionBy(entity, day).orderBy(*order)
    inner = units.select(entity, F.lag(element).over(within).alias("_from"), element.alias("_to")).filter(F.col("_from").isNotNull())
    ends = units.groupBy(entity, day).agg(F.min(element).alias("_first"), F.max(element).alias("_last"))
    across = Window.partitionBy(entity).orderBy(day)
    cross = ends.select(entity, F.lag("_last").over(across).alias("_from"), F.col("_first").alias("_to")).filter(
        F.col("_from").isNotNull()
    )
    pairs = inner.unionByName(cross)
    return pairs.select(
        entity, *[F.col(f"_from.{c}").alias(f"from_{c}") for c in payload], *[F.col(f"_to.{c}").alias(f"to_{c}") for c in payload]
    )
