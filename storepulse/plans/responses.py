"""Cleaning raw survey answers into eligible physical-store answers.

Order matters and follows the business rules: filter the journey and store
reference, keep the latest answer per order and reason, and only then apply
the late-answer cutoff, so a late re-answer displaces an on-time one and is
then dropped itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.config import DEFAULT, NpsConfig
from storepulse.functions.keys import is_placeholder_ref, padded_tax_id, parse_store_id
from storepulse.functions.scoring import class_flag
from storepulse.operators.latest import keep_latest

CLEAN_COLUMNS = (
    "response_id", "ref_date", "order_date_raw", "order_code", "reason", "classification",
    "comment", "score", "store_id", "customer_tax_id", "detractors", "neutrals", "promoters",
)


def store_journey(config: NpsConfig = DEFAULT) -> Column:
    """Journey mentions a store pattern (case-sensitive)."""
    return reduce(lambda a, b: a | b, [F.col("journey").contains(p) for p in config.journey_patterns])


def eligible_responses(responses: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Store journeys with a real store reference and a class."""
    return responses.filter(
        store_journey(config)
        & F.col("store_ref").isNotNull()
        & F.col("classification").isNotNull()
        & ~is_placeholder_ref("store_ref", config.excluded_store_refs)
    )


def reason_key() -> Column:
    """Deduplication key of the reason; a missing reason reads ``no_reason``."""
    return F.coalesce(F.col("reason"), F.lit("no_reason"))


def latest_answers(responses: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Eligible answers reduced to the latest per order number and reason.

    Ties on the answer time go to the larger answer id.  Every answer without
    an order number competes in one group per reason.
    """
    eligible = eligible_responses(responses, config)
    return keep_latest(
        eligible,
        keys=[F.col("external_id"), reason_key()],
        order=[F.col("survey_answered_at"), F.col("id")],
    )


def answer_date() -> Column:
    return F.to_date("survey_answered_at")


def order_date() -> Column:
    return F.to_date("order_created_at")


def cutoff_date(order_day: Column, config: NpsConfig = DEFAULT) -> Column:
    """Last answer date accepted for an order placed on ``order_day``."""
    if config.cutoff_rule == "day_7":
        return F.date_add(F.last_day(order_day), 7)
    return F.date_add(F.trunc(order_day, "month"), config.cutoff_days)


def within_cutoff(config: NpsConfig = DEFAULT) -> Column:
    """Historical answers pass; from the cutover on, late answers fail.

    A NULL answer date fails both tests and drops the row.
    """
    cutover = F.lit(config.cutover)
    return (answer_date() < cutover) | (answer_date() <= cutoff_date(order_date(), config))


def reporting_date(config: NpsConfig = DEFAULT) -> Column:
    """Answer date before the cutover, order date from it on."""
    return F.when(answer_date() < F.lit(config.cutover), answer_date()).otherwise(order_date())


def clean_store_responses(responses: DataFrame, config: NpsConfig = DEFAULT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Eligible, deduplicated, on-time answers with their reporting keys.

    ``extra`` raw columns are carried along at the end, for audits.
    """
    return finish_clean(latest_answers(responses, config), config, extra)


def finish_clean(latest: DataFrame, config: NpsConfig = DEFAULT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cutoff and reporting keys for answers already reduced to the latest."""
    kept = latest.filter(within_cutoff(config))
    return kept.select(
        F.col("id").alias("response_id"),
        reporting_date(config).alias("ref_date"),
        order_date().alias("order_date_raw"),
        F.col("external_id").cast("string").alias("order_code"),
        "reason",
        "classification",
        "comment",
        "score",
        parse_store_id("store_ref").alias("store_id"),
        padded_tax_id("customer_ref", config.tax_id_width).alias("customer_tax_id"),
        class_flag("classification", "detractor").alias("detractors"),
        class_flag("classification", "neutral").alias("neutrals"),
        class_flag("classification", "promoter").alias("promoters"),
        *extra,
    )


def parse_store_refs(responses: DataFrame, stores: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Every distinct raw store reference with its parsed code and flags.

    The distinct references are few compared with the answers, so they are
    counted first and only then parsed and looked up in the store dimension.
    """
    from storepulse.operators.joins import small_side

    refs = responses.filter(F.col("store_ref").isNotNull()).groupBy("store_ref").agg(F.count("*").alias("rows"))
    parsed = refs.withColumn("store_id", parse_store_id("store_ref"))
    known_ids = stores.select(F.col("store_id").alias("_known_id")).filter(F.col("_known_id").isNotNull()).distinct()
    joined = parsed.join(small_side(known_ids, config.broadcast_max_rows, bounded_by=stores), F.col("store_id") == F.col("_known_id"), "left")
    return joined.select(
        "store_ref",
        "store_id",
        is_placeholder_ref("store_ref", config.excluded_store_refs).alias("placeholder"),
        F.col("_known_id").isNotNull().alias("known_store"),
        F.col("rows").cast("bigint").alias("rows"),
    )
