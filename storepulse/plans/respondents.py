"""Distinct respondents of any period, from small stored summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%.
PRECISION = 14


def daily_summaries(consolidated: DataFrame) -> DataFrame:
    """One mergeable summary of the respondents per region, store and day."""
    rows = consolidated.filter(F.col("tax_id").isNotNull())
    return rows.groupBy("region_id", "store_id", "date_modified").agg(F.hll_sketch_agg("tax_id", F.lit(PRECISION)).alias("customers"))


def respondents_between(summaries: DataFrame, first: date, last: date, keys: tuple[str, ...] = ("region_id",)) -> DataFrame:
    """Estimated distinct respondents of the days from ``first`` to ``last``,
    per ``keys``; filter ``summaries`` for a set of stores."""
    days = summaries.filter(F.col("date_modified").between(F.lit(first), F.lit(last)))
    return days.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_estimate"))


def respondents_any_period(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Estimated distinct respondents per region for every run of whole
    months between the months ``first`` and ``last``.

    Days are merged into months once; each run then adds one month to the
    run before it, so the work per region is one merge per period."""
    month = F.trunc("date_modified", "month")
    monthly = summaries.filter(month.between(F.lit(first), F.lit(last))).groupBy("region_id", month.alias("_month")).agg(F.hll_union_agg("customers").alias("customers"))
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    grid = (
        monthly.select(F.col("region_id").alias("_region")).distinct()
        .select("_region", F.explode(months).alias("first_month"))
        .select("_region", "first_month", F.explode(F.sequence("first_month", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("last_month"))
    )
    joined = grid.join(monthly, F.col("_region").eqNullSafe(F.col("region_id")) & (F.col("last_month") == F.col("_month")), "left")
    so_far = Window.partitionBy("_region", "first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    counted = joined.select(
        F.col("_region").alias("region_id"), "first_month", "last_month",
        F.count("customers").over(so_far).alias("_months"), F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).alias("customers_estimate"),
    )
    return counted.filter("_months > 0").drop("_months")
