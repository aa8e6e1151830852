"""Next-month NPS forecast per store from its monthly history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.scoring import nps_ratio, round_score
from storepulse.operators.counts import class_counts

# Weight of the latest month in the exponentially weighted average; each
# month further back weighs (1 - SMOOTHING) times less.
SMOOTHING = 0.5


def store_nps_forecast(consolidated: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Forecast each store's NPS for the month after its last answered month.

    Monthly class counts are pooled with exponentially decaying weights by
    age in months (gaps age too), and the forecast is the NPS of the
    weighted counts, so a month with many answers weighs more than one with
    few.  ``months`` is the number of months with answers behind it.
    """
    monthly = class_counts(consolidated.filter(F.col("store_id").isNotNull()), ["store_id", "month"])
    last = F.max("month").over(Window.partitionBy("store_id"))
    aged = monthly.withColumn("_last", last).withColumn("_age", F.months_between("_last", "month").cast("int"))
    weight = F.pow(F.lit(1.0 - smoothing), F.col("_age"))
    pooled = aged.groupBy("store_id", "_last").agg(
        *[F.sum(F.col(c) * weight).alias(c) for c in ("promoters", "neutrals", "detractors")],
        F.count("*").alias("months"),
        F.sum("promoters").alias("_p"), F.sum("neutrals").alias("_n"), F.sum("detractors").alias("_d"),
    )
    return pooled.select(
        "store_id",
        F.add_months("_last", 1).alias("forecast_month"),
        round_score(nps_ratio("promoters", "neutrals", "detractors"), 1).alias("forecast_nps"),
        round_score(nps_ratio("_p", "_n", "_d"), 1).alias("history_nps"),
        F.col("months").cast("bigint").alias("months"),
        (F.col("_p") + F.col("_n") + F.col("_d")).cast("bigint").alias("history_answers"),
    )


def forecast_backtest(consolidated: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Hold out each store's last month with answers, forecast it from the
    months before, and compare with the naive forecast (the previous month
    with answers), however long the store had none in between.  One row: stores evaluated and both mean absolute errors
    in NPS points.
    """
    rows = consolidated.filter(F.col("store_id").isNotNull())
    last = rows.groupBy(F.col("store_id").alias("_s")).agg(F.max("month").alias("_held"))
    tagged = rows.join(last, F.col("store_id") == F.col("_s"))
    history = tagged.filter(F.col("month") < F.col("_held")).drop("_s", "_held")
    held = tagged.filter(F.col("month") == F.col("_held")).drop("_s", "_held")
    actual = class_counts(held, ["store_id", "month"]).select(
        "store_id", F.col("month").alias("forecast_month"), nps_ratio("promoters", "neutrals", "detractors").alias("actual")
    )
    predicted = store_nps_forecast(history, smoothing)
    monthly = class_counts(history, ["store_id", "month"]).withColumn("_nps", nps_ratio("promoters", "neutrals", "detractors"))
    naive = monthly.groupBy("store_id").agg(F.max(F.struct("month", "_nps")).alias("_last")).select(
        "store_id", F.col("_last._nps").alias("naive")
    )
    joined = actual.join(predicted.select("store_id", "forecast_nps"), "store_id").join(naive, "store_id")
    scored = joined.filter(F.col("actual").isNotNull() & F.col("forecast_nps").isNotNull() & F.col("naive").isNotNull())
    return scored.agg(
        F.count("*").cast("bigint").alias("stores"),
        F.avg(F.abs(F.col("forecast_nps") - F.col("actual"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"),
    )
