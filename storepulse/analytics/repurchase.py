"""How likely each customer is to buy again in the next quarter."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.config import DEFAULT, NpsConfig
from storepulse.functions.keys import order_line_tax_id, padded_tax_id
from storepulse.session import stored

FEATURES = ("orders_year", "orders_half", "orders_quarter", "orders_ever", "months_since", "spending_year", "answers", "detractor")


def _features(orders: DataFrame, answers: DataFrame, until: date) -> DataFrame:
    """What was known of each customer before the day ``until``."""
    end = F.lit(until)
    age = F.datediff(end, "day")
    orders_in = lambda days: F.log1p(F.count_if(age <= days).cast("double"))
    bought = orders.filter(F.col("day") < end).groupBy("tax_id").agg(
        orders_in(365).alias("orders_year"), orders_in(182).alias("orders_half"), orders_in(91).alias("orders_quarter"), orders_in(100_000).alias("orders_ever"),
        (F.min(age) / 30.0).alias("months_since"),
        F.log1p(F.greatest(F.coalesce(F.sum(F.when(age <= 365, F.col("value"))), F.lit(0)), F.lit(0)).cast("double")).alias("spending_year"),
    )
    said = answers.filter(F.col("received_at") < end.cast("timestamp_ntz")).groupBy(F.col("tax_id").alias("_tax")).agg(
        F.log1p(F.count_distinct("id").cast("double")).alias("answers"), F.max((F.col("classification") == "detractor").cast("double")).alias("detractor")
    )
    zero = lambda c: F.coalesce(c, F.lit(0.0)).alias(c)
    return bought.join(said, F.col("tax_id") == F.col("_tax"), "left").select("tax_id", *[zero(c) for c in FEATURES])


def _bought_between(first: date, last: date) -> Column:
    return F.bool_or(F.col("day").between(F.lit(first), F.lit(last))).cast("double")


def repurchase_propensity(
    responses: DataFrame, transactions: DataFrame, quarter: date, earlier_quarter: date, config: NpsConfig = DEFAULT
) -> DataFrame:
    """Score every known customer for an order in the quarter that begins on
    ``quarter``.

    The model learns from the quarter before it, which begins on
    ``earlier_quarter``: what was known of customers by then, and who bought
    in it.  Rows dated on or after ``quarter`` are never read, so they can't
    change a score.  If all or none of the customers bought in the earlier
    quarter, there is nothing to learn and all scores are 0.5.
    """
    lines = transactions.filter(F.col("order_date") < F.lit(quarter).cast("timestamp_ntz")).select(order_line_tax_id().alias("tax_id"), "order_id", "order_date", "order_line_total_value")
    orders = stored(
        lines.filter(F.col("tax_id").isNotNull() & ~F.col("tax_id").rlike("^0*$"))
        .groupBy("tax_id", "order_id").agg(F.to_date(F.min("order_date")).alias("day"), F.sum("order_line_total_value").alias("value")),
        "customer-orders",
    )
    answers = responses.select(padded_tax_id("customer_ref", config.tax_id_width).alias("tax_id"), "id", "classification", "received_at").filter("tax_id IS NOT NULL")
    outcome = orders.groupBy(F.col("tax_id").alias("_buyer")).agg(_bought_between(earlier_quarter, quarter).alias("label"))
    known = stored(_features(orders, answers, earlier_quarter).join(outcome, F.col("tax_id") == F.col("_buyer")).drop("_buyer"), "repurchase-examples")
    scored = _features(orders, answers, quarter)
    if known.agg(F.count_distinct("label")).first()[0] < 2:
        return scored.select("tax_id", F.lit(0.5).alias("score"))
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(maxIter=50, regParam=0.001)]).fit(known)
    return model.transform(scored).select("tax_id", vector_to_array("probability")[1].alias("score"))
