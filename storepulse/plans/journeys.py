"""Answers seen together with what their customers bought, and where."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.analytics.identity import customer_identity_clusters, identity_edges
from storepulse.config import CLASSES, DEFAULT, NpsConfig
from storepulse.functions.keys import order_line_tax_id, profile_tax_id
from storepulse.functions.scoring import age_band
from storepulse.operators.joins import left_join_spreading_nulls, small_side
from storepulse.plans.customers import trailing_lines
from storepulse.plans.responses import clean_store_responses
from storepulse.session import stored


def spend_around_answer(consolidated: DataFrame, transactions: DataFrame, first: date, last: date, days: int = 90) -> DataFrame:
    """Purchases in the ``days`` before and after an answer, per class.

    Order lines are summed per customer and day.  Time is cut into blocks as
    long as a window; an answer meets only the three blocks that its two
    windows can touch, so the join is on equal keys and its size stays in
    proportion to the answers.
    """
    answers = consolidated.filter(
        F.col("tax_id").isNotNull() & F.col("classification").isin(*CLASSES) & F.col("date_modified").between(F.lit(first), F.lit(last))
    ).select("response_id", "tax_id", F.col("date_modified").alias("day"), "classification").distinct()
    block = lambda day: F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / days)
    daily = (
        transactions.filter(F.col("order_line_total_value").isNotNull())
        .select(order_line_tax_id().alias("_tax"), "order_id", F.to_date("order_date").alias("_on"), "order_line_total_value")
        .groupBy("_tax", "order_id", "_on").agg(F.sum("order_line_total_value").alias("_value"))
        .groupBy("_tax", "_on").agg(F.sum("_value").cast("decimal(38,2)").alias("_value"))
        .withColumn("_block", block(F.col("_on")))
    )
    near = answers.withColumn("block", F.explode(F.array(*[block(F.col("day")) + i for i in (-1, 0, 1)])))
    gap = F.datediff("_on", "day")
    met = near.join(daily, (F.col("tax_id") == F.col("_tax")) & (F.col("block") == F.col("_block")) & F.abs(gap).between(1, days), "left")
    part = lambda side: F.sum(F.when(side, F.col("_value")))
    per_answer = met.groupBy("response_id", "tax_id", "day", "classification").agg(
        part(gap < 0).alias("before"), part(gap > 0).alias("after"),
        F.coalesce(F.bool_or(gap < 0), F.lit(False)).alias("active"), F.coalesce(F.bool_or(gap > 0), F.lit(False)).alias("again"),
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")
    return per_answer.groupBy("classification").agg(
        F.count("*").alias("answers"), total("before").alias("spending_before"), total("after").alias("spending_after"),
        F.count_if("active").alias("active_before"), F.count_if(F.col("active") & F.col("again")).alias("retained"),
    )


def customer_360(responses: DataFrame, transactions: DataFrame, profiles: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """One row per real customer: the accounts connected through tax ids,
    with their trailing purchases and their answers.

    Answers find their customers through every tax id of a cluster, compared
    as numbers; an answer that fits several clusters counts in each.
    """
    config = config.resolved()
    accounts = stored(customer_identity_clusters(transactions, profiles), "identity-clusters")
    cluster_of = accounts.select(F.col("customer_id").alias("_account"), "cluster_id")

    lines = trailing_lines(transactions, config).filter(F.col("customer_id").isNotNull())
    per_order = lines.groupBy("customer_id", "order_id").agg(F.sum("order_line_total_value").alias("value"), F.max(F.to_date("order_date")).alias("on"))
    bought = (
        per_order.join(cluster_of, F.col("customer_id") == F.col("_account"))
        .groupBy("cluster_id", "order_id").agg(F.sum("value").alias("value"), F.max("on").alias("on"))
        .groupBy("cluster_id").agg(
            F.count("order_id").alias("orders"), F.sum("value").cast("decimal(28,2)").alias("spending"), F.max("on").alias("last_order_date")
        )
    )

    links = identity_edges(transactions, profiles).filter(F.col("link").rlike("^[0-9]+$"))
    numbers = (
        links.select("node", F.regexp_replace("link", "^0+", "").alias("_number"))
        .join(cluster_of, F.col("node") == F.col("_account")).select("cluster_id", "_number").distinct()
    )
    said = clean_store_responses(responses, config, extra=("customer_ref",)).filter(F.col("customer_ref").isNotNull())
    known = F.when(F.col("classification").isin(*CLASSES), F.col("classification"))
    answered = (
        said.groupBy(F.col("customer_ref").cast("string").alias("_ref"), "response_id", "ref_date").agg(F.min(known).alias("class"))
        .join(numbers, F.col("_ref") == F.col("_number"))
        .groupBy("cluster_id", "response_id", "ref_date").agg(F.min("class").alias("class"))
        .groupBy("cluster_id").agg(
            F.count_distinct("response_id").alias("answers"),
            F.max(F.when(F.col("class").isNotNull(), F.struct("ref_date", "response_id", "class"))).alias("latest"),
        )
    )
    customers = accounts.select("cluster_id", F.col("cluster_size").alias("accounts")).distinct()
    out = customers.join(bought, "cluster_id", "left").join(answered, "cluster_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return out.select("cluster_id", "accounts", count("orders"), "spending", "last_order_date", count("answers"), F.col("latest.class").alias("latest_class"))


def profile_at_answer(responses: DataFrame, profiles: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Each answer with the customer's profile as of its reporting date.

    The last version of each day is valid until the customer's next one, so
    an answer falls into at most one of these spans."""
    answers = clean_store_responses(responses, config).select("response_id", "ref_date", "customer_tax_id", "classification").distinct()
    versions = profiles.select(
        profile_tax_id().alias("_tax"), F.coalesce("customer_last_modification", "customer_registration_date").alias("_time"),
        "customer_id", "customer_gender", "customer_birth_date",
    ).filter(F.col("_tax").isNotNull() & F.col("_time").isNotNull()).withColumn("_from", F.to_date("_time"))
    best = Window.partitionBy("_tax", "_from").orderBy(
        F.col("_time").desc(), F.col("customer_id").desc_nulls_last(), F.col("customer_gender").asc_nulls_last(), F.col("customer_birth_date").asc_nulls_last()
    )
    daily = versions.withColumn("_rank", F.row_number().over(best)).filter("_rank = 1")
    spans = daily.select("_tax", "_from", F.lead("_from").over(Window.partitionBy("_tax").orderBy("_from")).alias("_until"), "customer_gender", "customer_birth_date")
    valid = (F.col("ref_date") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("ref_date") < F.col("_until")))
    joined = left_join_spreading_nulls(answers, spans, "customer_tax_id", "_tax", ["response_id"], also=valid)
    return joined.select(
        "response_id", "ref_date", "customer_tax_id", "classification", "customer_gender",
        age_band(F.year("ref_date") - F.year("customer_birth_date")).alias("age_band"), F.col("_from").alias("profile_date"),
    )


def store_response_rates(responses: DataFrame, transactions: DataFrame, order_stores: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Orders, sales and the share of orders with an answer, per store and
    month of the order.  An order with several stores counts in each."""
    orders = transactions.groupBy("order_id").agg(F.trunc(F.min("order_date"), "month").alias("month"), F.sum("order_line_total_value").alias("value"))
    stores = order_stores.filter(F.col("store_id").isNotNull()).select(F.col("order_number").cast("string").alias("_order"), "store_id").distinct()
    answered = clean_store_responses(responses, config).select(F.col("order_code").alias("_code")).filter("_code IS NOT NULL").distinct()
    joined = orders.join(stores, F.col("order_id") == F.col("_order"), "left").join(answered, F.col("order_id") == F.col("_code"), "left")
    return joined.groupBy("store_id", "month").agg(
        F.count("*").alias("orders"), F.sum("value").cast("decimal(28,2)").alias("spending"), F.count("_code").alias("answered")
    ).withColumn("response_rate", F.col("answered") / F.col("orders"))


def recover_answer_stores(responses: DataFrame, order_stores: DataFrame, stores: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Answers without a known store get the one that sold their order, if
    there is exactly one; answers whose store didn't sell it are marked."""
    known = small_side(stores.select(F.col("store_id").alias("_known")).distinct(), config.broadcast_max_rows, bounded_by=stores)
    answers = clean_store_responses(responses, config).select("response_id", "order_code", F.col("store_id").alias("stated_store_id")).distinct()
    sellers = (
        order_stores.join(known, F.col("store_id") == F.col("_known"), "left_semi")
        .groupBy(F.col("order_number").cast("string").alias("_order")).agg(F.collect_set("store_id").alias("_sellers"))
    )
    joined = left_join_spreading_nulls(answers.join(known, F.col("stated_store_id") == F.col("_known"), "left"), sellers, "order_code", "_order", ["response_id"])
    single = F.when(F.size("_sellers") == 1, F.get("_sellers", F.lit(0)))
    return joined.select(
        "response_id", "order_code", "stated_store_id", F.coalesce("_known", single).alias("store_id"),
        F.when(F.col("_known").isNotNull(), "reference").when(single.isNotNull(), "order").alias("source"),
        F.coalesce(~F.array_contains("_sellers", F.col("_known")), F.lit(False)).alias("contradicted"),
    )
