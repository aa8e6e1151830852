"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    Reads no more than ``max_rows + 1`` rows, so the check stays cheap even
    when the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int, bounded_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if its size is proven small.

    ``bounded_by`` is a table with at least as many rows as ``df`` (for
    example the raw table ``df`` was aggregated from); checking it instead
    avoids running ``df``'s own plan just to count it.  Beyond the bound the
    frame is returned untouched and Spark falls back to a shuffle join,
    which is slower but correct at any size.
    """
    probe = df if bounded_by is None else bounded_by
    return F.broadcast(df) if has_at_most(probe, max_rows) else df


def left_join_spreading_nulls(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, spread_by: list[str], also: Column | None = None, distinct: bool = False
) -> DataFrame:
    """Left join on ``left_key == right_key``, and on the condition ``also``
    if there is one, without a NULL-key hot spot.

    A NULL key never matches, yet a shuffle join sends every NULL-key row to
    the same reducer.  Those rows get a join key that cannot match (it
    starts with a NUL character and the key column stays NULL in the
    condition) and that hashes by ``spread_by``, so they spread evenly.

    ``distinct`` drops repeated rows of ``left`` first.  Equal rows have equal
    join keys, so the shuffle for the join serves both.
    """
    salted = F.coalesce(
        F.col(left_key), F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in spread_by]).cast("string"))
    )
    keyed = left.withColumn("_join_key", salted)
    if distinct:
        keyed = keyed.repartition("_join_key").distinct()
    cond = (F.col("_join_key") == right[right_key]) & F.col(left_key).isNotNull()
    if also is not None:
        cond = cond & also
    return keyed.join(right, cond, "left").drop("_join_key")
