"""Distinct-answer class counts, the building block of every NPS rollup.

A response can occupy several consolidated rows (one per reason, or per
matched order time or store record), so reports count distinct response ids
per class.  Deduplicating ``(keys, response_id, class)`` first and then
summing avoids Spark's ``Expand`` plan for several distinct aggregates and
keeps both aggregation levels map-side combined, which is what holds up when
one group (a flagship store, a NULL region) carries a large share of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.config import CLASSES
from storepulse.functions.scoring import nps_band, nps_ratio, round_score


def canonical_class(classification: Column | str = "classification") -> Column:
    """The class when spelled exactly as one of the three words, else NULL."""
    c = F.col(classification) if isinstance(classification, str) else classification
    return F.when(c.isin(*CLASSES), c)


def class_counts(
    df: DataFrame,
    keys: Sequence[str | Column],
    id_col: str = "response_id",
    classification: str = "classification",
    respondents: bool = False,
) -> DataFrame:
    """``keys`` + promoters, neutrals, detractors as distinct ``id_col``.

    Every group present in ``df`` appears, with zero counts when none of its
    rows carries a standard class.  ``respondents`` adds the number of
    distinct ids of the group, classified or not.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    units = df.select(*key_cols, F.col(id_col).alias("_id"), canonical_class(classification).alias("_cls")).distinct()
    names = units.columns[: len(key_cols)]
    aggs = [F.count_if(F.col("_cls") == F.lit(c)).cast("bigint").alias(c + "s") for c in CLASSES]
    if respondents:
        aggs.append(F.count_distinct("_id").alias("respondents"))
    return units.groupBy(*names).agg(*aggs)


def with_nps(df: DataFrame, band: bool = True, places: int = 0) -> DataFrame:
    """Add ``nps`` (rounded) and, optionally, ``nps_band`` (NULL for NULL)."""
    ratio = nps_ratio("promoters", "neutrals", "detractors")
    out = df.withColumn("nps", round_score(ratio, places))
    return out.withColumn("nps_band", nps_band(ratio)) if band else out
