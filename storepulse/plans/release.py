"""A release of the consolidated answers that identifies nobody."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.config import DEFAULT, NpsConfig
from storepulse.operators.joins import small_side

UNCHANGED = (
    "region_id", "state", "store_type", "reason", "reason_score_band", "reason_group", "classification",
    "score", "customer_gender", "age_band", "detractors", "neutrals", "promoters",
)


def pseudonym(value: Column, secret: str, purpose: str) -> Column:
    """A key that stands for ``value``.  It takes the secret to compute it,
    even for someone who can list all possible values."""
    keyed = lambda text: F.sha2(F.concat(F.lit(f"{secret}:{purpose}:"), text).cast("binary"), 256)
    return keyed(keyed(value.cast("string")))


def _numbered(rows: DataFrame, column: str, label: str, secret: str, config: NpsConfig) -> DataFrame:
    """A placeholder name for every distinct value, numbered from 1 in an
    order that only the secret gives.  One row per store or district is
    ranked, so a single task does."""
    values = rows.select(F.col(column).alias(f"_{column}")).filter(F.col(f"_{column}").isNotNull()).distinct()
    place = F.row_number().over(Window.orderBy(pseudonym(F.col(f"_{column}"), secret, column)))
    return small_side(values.select(f"_{column}", F.concat(F.lit(f"{label} "), place.cast("string")).alias(label)), config.broadcast_max_rows)


def anonymized_release(consolidated: DataFrame, secret: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """The consolidated answers with placeholder stores and districts, keys
    instead of answer and tax ids, and reasons only in the standard wording
    (others may be the customer's own words).

    The same secret gives the same keys again; a new one makes two releases
    impossible to link.  It isn't part of the result.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 characters")
    stores = _numbered(consolidated, "store_id", "Loja", secret, config)
    districts = _numbered(consolidated, "district_name", "Distrito", secret, config)
    rows = consolidated.withColumn("reason", F.when(F.col("reason_group").isNotNull(), F.col("reason")))
    rows = rows.join(stores, F.col("store_id") == F.col("_store_id"), "left").join(districts, F.col("district_name") == F.col("_district_name"), "left")
    return rows.select(
        pseudonym(F.col("response_id"), secret, "answer").alias("answer_key"), pseudonym(F.col("tax_id"), secret, "customer").alias("customer_key"),
        "date_modified", "month", F.col("Loja").alias("store"), F.col("Distrito").alias("district"), *UNCHANGED,
    )
