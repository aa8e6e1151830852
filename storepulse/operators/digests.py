"""Comparing two versions of a large table by checksums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import stored


def changed_keys(earlier: DataFrame, later: DataFrame, key: str, groups: list[str], ignore: tuple[str, ...] = ()) -> DataFrame:
    """Keys whose set of rows differs between two versions.

    Returns ``key``, ``change`` (``added``, ``removed`` or ``changed``) and
    ``changed_columns``: for a changed key, the columns whose set of values
    differs, in table order.  Row order and repeated rows don't matter, NULLs
    are equal, and the columns ``ignore`` aren't looked at.

    Each version is first reduced to a checksum per ``groups``.  Only rows of
    groups with different checksums are compared one by one, and only the
    keys that differ there are looked at column by column.
    """
    columns = [c for c in earlier.columns if c not in ignore]
    # Two hashes of different seeds: their chance agreement can be ruled out.
    digest = F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))
    both = earlier.select(*columns, F.lit(False).alias("_later")).unionByName(later.select(*columns, F.lit(True).alias("_later")))
    rows = stored(both.select(key, *[c for c in groups if c != key], "_later", digest.alias("_digest")).distinct(), "row-digests")

    total = lambda side, part: F.sum(F.when(F.col("_later") == side, F.col(f"_digest.{part}").cast("decimal(38,0)")))
    sums = rows.groupBy(*groups).agg(*[total(side, part).alias(f"{part}_{side}") for side in (False, True) for part in "ab"])
    differ = sums.filter("NOT (a_false <=> a_true AND b_false <=> b_true)").select(*[F.col(c).alias(f"_g_{c}") for c in groups])
    same_group = F.lit(True)
    for c in groups:
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    one_sided = rows.join(differ, same_group, "left_semi").groupBy(key, "_digest").agg(F.count("*").alias("_sides")).filter("_sides = 1")
    keys = stored(one_sided.select(F.col(key).alias("_key")).distinct(), "changed-keys")

    values = lambda side, c: F.collect_set(F.when(F.col("_later") == side, F.struct(F.col(c))))
    # Few rows share a key: moving the rows is cheaper than moving a set for each column.
    sides = both.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi").repartition(key).groupBy(key).agg(
        F.bool_or("_later").alias("_in_later"), F.bool_or(~F.col("_later")).alias("_in_earlier"),
        *[values(side, c).alias(f"_{side}_{c}") for c in columns for side in (False, True)],
    )
    change = F.when(~F.col("_in_earlier"), "added").when(~F.col("_in_later"), "removed").otherwise("changed")
    moved = [F.when(F.sort_array(f"_False_{c}") != F.sort_array(f"_True_{c}"), F.lit(c)) for c in columns]
    return sides.select(key, change.alias("change"), F.when(change == "changed", F.concat_ws(",", *moved)).alias("changed_columns"))
