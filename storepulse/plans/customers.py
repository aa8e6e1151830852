"""Customer-side lookups: orders, current profiles and trailing spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.config import DEFAULT, NpsConfig
from storepulse.functions.keys import order_line_tax_id, profile_tax_id
from storepulse.operators.joins import left_join_spreading_nulls
from storepulse.operators.latest import keep_latest


def customer_identities(transactions: DataFrame) -> DataFrame:
    """Distinct (tax_id, customer_id) pairs seen on order lines."""
    return transactions.select(order_line_tax_id().alias("tax_id"), "customer_id").distinct()


def order_lookup(transactions: DataFrame) -> DataFrame:
    """Each order with its times, tax id and every account linked to that id.

    Lines are reduced to distinct (time, order, tax id) before the join, and
    the identity pairs are distinct, so the join output is already distinct.
    Lines without a tax id are spread instead of meeting on one reducer; the
    till's placeholder tax id is a hot key on the line side, which adaptive
    execution splits in the sort-merge join.
    """
    orders = transactions.select("order_date", "order_id", order_line_tax_id().alias("tax_id")).distinct()
    pairs = customer_identities(transactions).filter(F.col("tax_id").isNotNull()).withColumnRenamed("tax_id", "_pair_tax_id")
    joined = left_join_spreading_nulls(orders, pairs, "tax_id", "_pair_tax_id", ["order_id", "order_date"])
    return joined.select(
        F.col("order_date").alias("order_datetime"),
        "order_id",
        F.col("order_date").alias("order_date_raw"),
        F.col("customer_id").cast("string").alias("customer_id"),
        "tax_id",
    )


def order_times(transactions: DataFrame) -> DataFrame:
    """Distinct (order_id, order time): what the response table needs of an
    order.  Skips the account self-join, which only multiplies rows that the
    consolidated table collapses again."""
    return transactions.select("order_id", F.col("order_date").alias("order_datetime")).distinct()


def current_profiles(profiles: DataFrame) -> DataFrame:
    """Current profile per tax id and brand.

    First the latest record per personal id (modification time, else
    registration time; ties to the larger account id), then only records
    that hold their brand's latest modification time for their tax id.
    Records missing brand, tax id or modification time drop out.
    """
    # Identical records tie on every column, so whichever is kept is the same.
    latest = keep_latest(
        profiles,
        keys=[F.col("customer_cpf")],
        order=[F.coalesce("customer_last_modification", "customer_registration_date"), F.col("customer_id")],
    ).withColumn("tax_id", profile_tax_id())
    brand_latest = latest.groupBy("brand", "tax_id").agg(F.max("customer_last_modification").alias("_latest_mod"))
    kept = latest.join(
        brand_latest.withColumnsRenamed({"brand": "_b", "tax_id": "_t"}),
        (F.col("brand") == F.col("_b"))
        & (F.col("tax_id") == F.col("_t"))
        & (F.col("customer_last_modification") == F.col("_latest_mod")),
        "inner",
    )
    return kept.select("tax_id", "customer_gender", "customer_birth_date", "customer_id")


def trailing_lines(transactions: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Valued order lines dated on or after the trailing-window start.

    There is no upper bound, so future-dated lines count.  The bound is a
    literal, so it reaches the Parquet scan as a pushed filter.
    """
    start = F.lit(config.trailing_start)
    return transactions.filter(F.col("order_line_total_value").isNotNull() & (F.to_date("order_date") >= start))


def customer_activity(transactions: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Per tax id over the trailing window: spending and distinct orders.

    Lines are summed per order first and per tax id after that, so the lines
    of a tax id that the tills use for everyone are spread by order.
    """
    lines = trailing_lines(transactions, config).select(order_line_tax_id().alias("tax_id"), "order_id", "order_line_total_value")
    per_order = lines.groupBy("tax_id", "order_id").agg(F.sum("order_line_total_value").alias("_value"))
    return per_order.groupBy("tax_id").agg(
        F.sum("_value").cast("decimal(28,2)").alias("spending"),
        F.count("order_id").alias("order_count"),
    )


def customer_trailing_spend(transactions: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Average ticket and spending per tax id over the trailing months."""
    activity = customer_activity(transactions, config)
    return activity.select(
        "tax_id",
        F.try_divide(F.col("spending").cast("double"), F.col("order_count").cast("double")).alias("avg_ticket"),
        "spending",
    )
