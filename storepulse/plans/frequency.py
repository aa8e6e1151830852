"""Purchase frequency of respondents by their latest NPS classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.config import CLASSES, DEFAULT, NpsConfig
from storepulse.functions.scoring import frequency_band, round_score
from storepulse.operators.latest import keep_latest
from storepulse.plans.customers import customer_activity


def customer_latest_class(consolidated: DataFrame) -> DataFrame:
    """Each respondent's class on their latest reporting date.

    Only exactly-spelled classes count; ties on the date go to the larger
    response id.
    """
    rows = consolidated.filter(F.col("tax_id").isNotNull() & F.col("classification").isin(*CLASSES)).select(
        "tax_id", "classification", F.col("date_modified").alias("last_date"), F.col("response_id").alias("last_response_id")
    )
    return keep_latest(rows, keys=[F.col("tax_id")], order=[F.col("last_date"), F.col("last_response_id")])


def orders_per_customer(latest_class: DataFrame, transactions: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Trailing distinct order count per classified respondent, 0 if none.

    Lines are aggregated before the join, so it sees one row per buyer
    instead of every order line.
    """
    activity = customer_activity(transactions, config).select(F.col("tax_id").alias("_a_tax_id"), "order_count")
    joined = latest_class.join(activity, F.col("tax_id") == F.col("_a_tax_id"), "left")
    return joined.select("tax_id", "classification", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"))


def purchase_frequency(orders: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Respondents per class and frequency band, with the band's share.

    At most a dozen rows survive the first aggregate, so the class totals are
    a window over that tiny result rather than another join.
    """
    bands = orders.groupBy("classification", frequency_band("order_count", config.zero_orders_label).alias("frequency_band")).agg(
        F.count_distinct("tax_id").alias("customer_count")
    )
    total = F.sum("customer_count").over(Window.partitionBy("classification"))
    return (
        bands.withColumn("total_customers_by_classification", total.cast("bigint"))
        .withColumn(
            "customer_pct",
            round_score(F.try_divide(F.col("customer_count").cast("double"), F.col("total_customers_by_classification").cast("double")) * 100, 1),
        )
        .orderBy("classification", "frequency_band")
    )
