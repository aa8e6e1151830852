"""Data-quality audits: repeatable jobs that explain why dashboard numbers
move, from the raw answers to the consolidated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.config import CLASSES, DEFAULT, NpsConfig
from storepulse.functions.keys import is_placeholder_ref, order_line_tax_id, parse_store_id
from storepulse.functions.text import normalize_reason
from storepulse.operators.counts import class_counts
from storepulse.operators.joins import small_side
from storepulse.operators.reconcile import reconcile
from storepulse.plans.responses import (
    answer_date,
    latest_answers,
    order_date,
    store_journey,
)


def _answer_month() -> F.Column:
    return F.trunc(F.to_date("survey_answered_at"), "month")


def audit_journey_coverage(responses: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Rows kept and dropped by the journey filter per answer month and journey."""
    kept = F.count_if(F.coalesce(store_journey(config), F.lit(False)))
    counts = responses.groupBy(_answer_month().alias("month"), "journey").agg(
        F.count("*").alias("rows"), kept.alias("kept")
    )
    return counts.select("month", "journey", "rows", "kept", (F.col("rows") - F.col("kept")).alias("dropped"))


def audit_date_axis(consolidated: DataFrame) -> DataFrame:
    """Answers per month by reporting date and by matched order date."""
    by_reporting = consolidated.groupBy("month").agg(F.count_distinct("response_id").alias("by_reporting_date"))
    by_order = (
        consolidated.filter(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.count_distinct("response_id").alias("by_order_date"))
    )
    with_order = consolidated.filter(F.col("order_date").isNotNull()).select(F.col("response_id").alias("_id")).distinct()
    without = (
        consolidated.select("month", "response_id").distinct()
        .join(with_order, F.col("response_id") == F.col("_id"), "left_anti")
        .groupBy("month").agg(F.count("*").alias("without_order"))
    )
    joined = by_reporting.join(by_order, "month", "full").join(without, "month", "full")
    return joined.select(
        "month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("by_reporting_date", "by_order_date", "without_order")]
    )


def audit_store_refs(responses: DataFrame, stores: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Every raw row's store reference as missing, placeholder, unparseable,
    unknown or valid.  Rows are first reduced to distinct references."""
    refs = responses.groupBy("store_ref").agg(F.count("*").alias("_rows")).withColumn("_id", parse_store_id("store_ref"))
    known = stores.select(F.col("store_id").alias("_known")).filter(F.col("_known").isNotNull()).distinct()
    refs = refs.join(small_side(known, config.broadcast_max_rows, bounded_by=stores), F.col("_id") == F.col("_known"), "left")
    category = (
        F.when(F.col("store_ref").isNull(), F.lit("missing"))
        .when(is_placeholder_ref("store_ref", config.excluded_store_refs), F.lit("placeholder"))
        .when(F.col("_id").isNull(), F.lit("unparseable"))
        .when(F.col("_known").isNull(), F.lit("unknown"))
        .otherwise(F.lit("valid"))
    )
    return refs.groupBy(category.alias("category")).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count("store_ref").cast("bigint").alias("spellings"),
        F.count_distinct("_id").cast("bigint").alias("stores"),
    )


def reconcile_store_month(consolidated: DataFrame, clean: DataFrame) -> DataFrame:
    """Store-months whose class counts differ between the consolidated table
    and the cleaned answers, or exist on one side only."""
    keys, values = ["store_id", "month"], ["promoters", "neutrals", "detractors"]
    left = class_counts(consolidated, keys)
    right = class_counts(clean.withColumn("month", F.trunc("ref_date", "month")), keys)
    return reconcile(left, right, keys, values)


def audit_reason_match_tiers(mapped: DataFrame) -> DataFrame:
    """Answers and rows per month and match tier (NULL = unmatched)."""
    return mapped.groupBy(F.trunc("ref_date", "month").alias("month"), "match_tier").agg(
        F.count_distinct("response_id").alias("answers"), F.count("*").alias("rows")
    )


def unmapped_reasons(mapped_rows: DataFrame) -> DataFrame:
    """Normalized reason texts no mapping tier matches, with volume and dates.

    ``mapped_rows`` is the uncollapsed mapping output, where an unmatched
    cleaned answer is exactly one row.
    """
    unmatched = mapped_rows.filter(F.col("match_tier").isNull() & F.col("raw_reason").isNotNull())
    return unmatched.groupBy(normalize_reason("raw_reason").alias("reason_norm"), "classification").agg(
        F.count("*").alias("rows"),
        F.count_distinct("response_id").alias("answers"),
        F.min("ref_date").alias("first_date"),
        F.max("ref_date").alias("last_date"),
    )


def audit_mapping_conflicts(mapping: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Legacy labels that map to more than one standard outcome per class."""
    rows = mapping.filter(F.col("channel") == F.lit(config.channel)).distinct()
    outcome = F.struct("new_reason", "score_band", "reason_group")
    grouped = rows.groupBy(
        normalize_reason("old_reason").alias("old_reason_norm"), F.lower("base_classification").alias("classification")
    ).agg(
        F.count_distinct(outcome).alias("variants"),
        F.array_sort(F.collect_set("new_reason")).alias("new_reasons"),
    )
    return grouped.filter(F.col("variants") > 1)


def audit_profile_match(clean_with_ref: DataFrame, profiles: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Why cleaned answers do or do not find a current profile."""
    from storepulse.plans.customers import current_profiles

    ids = current_profiles(profiles).select(F.col("tax_id").alias("_p")).filter(F.col("_p").isNotNull()).distinct()
    joined = clean_with_ref.join(ids, F.col("customer_tax_id") == F.col("_p"), "left")
    limit = 10 ** config.tax_id_width - 1
    category = (
        F.when(F.col("customer_ref").isNull(), F.lit("no_customer_ref"))
        .when(F.col("customer_ref") > F.lit(limit), F.lit("id_truncated"))
        .when(F.col("_p").isNotNull(), F.lit("matched"))
        .otherwise(F.lit("no_profile"))
    )
    return joined.groupBy(category.alias("category")).agg(
        F.count("*").alias("rows"), F.count_distinct("response_id").alias("answers")
    )


def audit_tax_id_links(transactions: DataFrame) -> DataFrame:
    """Tax ids linked to two or more account ids on the order lines.

    Lines are first reduced per (tax id, order, account); accounts and
    orders are then counted in two aggregates joined on the tax id.
    """
    lines = transactions.select(order_line_tax_id().alias("tax_id"), "order_id", "customer_id").filter(F.col("tax_id").isNotNull())
    accounts = (
        lines.filter(F.col("customer_id").isNotNull()).select("tax_id", "customer_id").distinct()
        .groupBy("tax_id").agg(F.count("*").alias("customer_ids"))
        .filter(F.col("customer_ids") >= 2)
    )
    per_order = lines.groupBy("tax_id", "order_id").agg(F.count("*").alias("_lines"))
    totals = per_order.groupBy("tax_id").agg(F.sum("_lines").alias("lines"), F.count("*").alias("orders"))
    joined = accounts.join(totals, "tax_id")
    return joined.select("tax_id", *[F.col(c).cast("bigint").alias(c) for c in ("customer_ids", "lines", "orders")])


def audit_cutoff_rules(responses: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """The coded 37-day cutoff beside a literal day-7-of-next-month rule,
    per order month, for answers from the cutover on."""
    rows = latest_answers(responses, config).filter(answer_date() >= F.lit(config.cutover))
    month = F.trunc(order_date(), "month")
    coded = answer_date() <= F.date_add(month, config.cutoff_days)
    literal = answer_date() <= F.date_add(F.last_day(order_date()), 7)
    return rows.groupBy(month.alias("month")).agg(
        F.count("*").alias("at_risk"),
        F.count_if(F.coalesce(coded, F.lit(False))).alias("kept_37_days"),
        F.count_if(F.coalesce(literal, F.lit(False))).alias("kept_day_7"),
    )


def audit_response_duplicates(responses: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Per answer month: raw rows, replayed copies, eligible and displaced answers."""
    month = _answer_month().alias("month")
    distinct = responses.groupBy(*responses.columns).agg(F.count("*").alias("_copies"))
    counts = distinct.groupBy(month).agg(
        F.sum("_copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.count_if(_eligible_expr(config)).alias("eligible"),
    )
    latest = latest_answers(distinct.drop("_copies"), config).groupBy(month).agg(F.count("*").alias("latest_kept"))
    joined = counts.join(latest, counts["month"].eqNullSafe(latest["month"]), "left").drop(latest["month"])
    filled = joined.select(
        "month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "distinct_rows", "eligible", "latest_kept")]
    )
    return filled.withColumn("displaced", F.col("eligible") - F.col("latest_kept"))


def _eligible_expr(config: NpsConfig) -> F.Column:
    return F.coalesce(
        store_journey(config)
        & F.col("store_ref").isNotNull()
        & F.col("classification").isNotNull()
        & ~is_placeholder_ref("store_ref", config.excluded_store_refs),
        F.lit(False),
    )


QUALITY_RULES = (
    "repeated_row", "null_external_id", "null_reason", "null_classification", "nonstandard_classification",
    "null_score", "score_out_of_range", "score_class_disagree", "null_answer_time", "answer_before_order",
    "unparseable_store_ref", "received_late",
)


def response_quality_summary(responses: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Rows failing each data-quality rule and their share of all rows.

    """
    cls, score = F.col("classification"), F.col("score")
    band_ok = (
        F.when(cls == "detractor", score.between(0, 6))
        .when(cls == "neutral", score.between(7, 8))
        .when(cls == "promoter", score.between(9, 10))
    )
    rules = {
        "null_external_id": F.col("external_id").isNull(),
        "null_reason": F.col("reason").isNull(),
        "null_classification": cls.isNull(),
        "nonstandard_classification": cls.isNotNull() & ~cls.isin(*CLASSES),
        "null_score": score.isNull(),
        "score_out_of_range": score.isNotNull() & ~score.between(0, 10),
        "score_class_disagree": cls.isin(*CLASSES) & score.isNotNull() & ~band_ok,
        "null_answer_time": F.col("survey_answered_at").isNull(),
        "answer_before_order": F.col("survey_answered_at") < F.col("order_created_at"),
        "unparseable_store_ref": F.col("store_ref").isNotNull()
        & ~is_placeholder_ref("store_ref", config.excluded_store_refs)
        & parse_store_id("store_ref").isNull(),
        "received_late": F.col("received_at") > F.col("survey_answered_at") + F.expr("INTERVAL 24 HOURS"),
    }
    # Identical rows share every rule's outcome, so rows are grouped once
    # and each rule sums the copy counts of the distinct rows failing it.
    distinct = responses.groupBy(*responses.columns).agg(F.count("*").alias("_copies"))
    both = distinct.agg(
        F.sum("_copies").alias("_n"),
        (F.sum("_copies") - F.count("*")).alias("repeated_row"),
        *[F.sum(F.when(F.coalesce(expr, F.lit(False)), F.col("_copies")).otherwise(0)).alias(name) for name, expr in rules.items()],
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("failing_rows")) for r in QUALITY_RULES]))
    out = both.select("_n", stacked.alias("_r"))
    return out.select(
        F.col("_r.rule").alias("rule"),
        F.col("_r.failing_rows").alias("failing_rows"),
        F.try_divide(F.col("_r.failing_rows").cast("double"), F.col("_n").cast("double")).alias("share"),
    )


def audit_lookup_fanout(consolidated: DataFrame) -> DataFrame:
    """Responses with two or more consolidated rows and which lookups differ.

    Multi-row responses are found with one cheap count first; the distinct
    counts then run only over their rows.
    """
    multi = consolidated.groupBy(F.col("response_id").alias("_id")).agg(F.count("*").alias("rows")).filter(F.col("rows") >= 2)
    rows = consolidated.join(multi, F.col("response_id") == F.col("_id"), "inner")
    return rows.groupBy("response_id", "rows").agg(
        F.count_distinct(F.struct("reason")).alias("reasons"),
        F.count_distinct(F.struct("order_datetime_raw")).alias("order_times"),
        F.count_distinct(F.struct("store_name")).alias("store_names"),
        F.count_distinct(F.struct("customer_gender", "age")).alias("profiles"),
    ).select("response_id", *[F.col(c).cast("bigint").alias(c) for c in ("rows", "reasons", "order_times", "store_names", "profiles")])


def answer_lag_histogram(responses: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Days from order to answer per order month, in buckets, over eligible
    answers (each answer id and pair of times once)."""
    from storepulse.plans.responses import eligible_responses

    units = eligible_responses(responses, config).select("id", "survey_answered_at", "order_created_at").distinct()
    lag = F.datediff(answer_date(), order_date())
    bucket = (
        F.when(lag.isNull(), F.lit("unknown"))
        .when(lag < 0, F.lit("negative"))
        .when(lag <= 7, F.lit("0-7"))
        .when(lag <= 30, F.lit("8-30"))
        .when(lag <= 37, F.lit("31-37"))
        .when(lag <= 60, F.lit("38-60"))
        .otherwise(F.lit("61+"))
    )
    return units.groupBy(F.trunc(order_date(), "month").alias("month"), bucket.alias("bucket")).agg(
        F.count("*").cast("bigint").alias("answers")
    )
