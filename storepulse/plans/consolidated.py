"""The 32-column consolidated response table.

Cleaned, reason-mapped answers are enriched with the current profile, the
order time, the store and the trailing spend, and scored per row.  The
business keeps a per-row ``store_nps`` (always -100, 0, 100 or NULL);
store, region and month rollups are the reports in ``plans.reports``.

Data movement: the sheet and the store dimension are broadcast behind a
row-count check; profiles, orders and spend are shuffle-joined on their
keys.  Every lookup is deduplicated on the columns it contributes before the
join, so a repeated key only fans out rows that really differ.
"""

from __future__ import annotations

import dataclasses
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.config import DEFAULT, NpsConfig
from storepulse.functions.scoring import age_band, nps_band, nps_band_order, nps_ratio, round_score
from storepulse.operators.joins import left_join_spreading_nulls, small_side
from storepulse.plans.customers import current_profiles, customer_trailing_spend, order_times
from storepulse.plans.reasons import map_response_reasons
from storepulse.plans.responses import clean_store_responses, eligible_responses
from storepulse.sources.tables import Sources

CONSOLIDATED_COLUMNS = (
    "response_id", "date_modified", "month", "store_id", "store_name", "region_id", "district_name",
    "state", "store_type", "reason", "reason_score_band", "reason_group", "classification", "comment",
    "score", "tax_id", "customer_gender", "age_band", "age", "order_date", "order_datetime_raw",
    "order_date_converted", "order_id", "detractors", "neutrals", "promoters", "store_nps", "nps_band",
    "nps_band_order", "avg_ticket", "spending", "refreshed_at",
)


def profile_lookup(profiles: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Distinct (tax_id, gender, age) of current profiles.

    Age counts calendar-year boundaries up to the run's business day.
    """
    age = F.lit(config.as_of.year) - F.year("customer_birth_date")
    return (
        current_profiles(profiles)
        .select(F.col("tax_id").alias("_p_tax_id"), "customer_gender", age.alias("_age"))
        .distinct()
    )


def store_lookup(stores: DataFrame) -> DataFrame:
    return stores.select(
        F.col("store_id").alias("_s_store_id"), "store_name", "region_id", "district_name", "state", "store_type"
    ).distinct()


@dataclasses.dataclass(frozen=True)
class Lookups:
    """Everything the enrichment joins read besides the answers themselves."""

    mapping: DataFrame
    profiles: DataFrame
    orders: DataFrame
    stores: DataFrame
    spend: DataFrame


def build_lookups(sources: Sources, config: NpsConfig = DEFAULT, answers: DataFrame | None = None) -> Lookups:
    """Lookups for the enrichment joins.

    Given raw ``answers``, at least those to be enriched, order lines are
    first cut down (by a semi join) to the order numbers among them: most
    orders were never answered, and this keeps them out of the order
    aggregation.  The semi join shuffles lines on the key the aggregation
    groups by, so no further shuffle of the lines is needed.
    """
    lines = sources.transactions
    order_lines = lines
    if answers is not None:
        codes = answers.select(F.col("external_id").cast("string").alias("_code")).filter(F.col("_code").isNotNull()).distinct()
        order_lines = lines.join(codes, F.col("order_id") == F.col("_code"), "left_semi")
    return Lookups(
        mapping=sources.mapping,
        profiles=profile_lookup(sources.profiles, config),
        orders=order_times(order_lines).withColumnRenamed("order_id", "_o_order_id"),
        stores=small_side(store_lookup(sources.stores), config.broadcast_max_rows, bounded_by=sources.stores),
        spend=customer_trailing_spend(lines, config).withColumnRenamed("tax_id", "_t_tax_id"),
    )


def consolidate(sources: Sources, config: NpsConfig = DEFAULT) -> DataFrame:
    """The consolidated table from the five sources."""
    config = config.resolved()
    clean = clean_store_responses(sources.responses, config)
    # Answers that cleaning drops only add orders that nothing is joined to;
    # cleaning them here too would move every answer once more.
    lookups = build_lookups(sources, config, answers=eligible_responses(sources.responses, config))
    return enrich(clean, lookups, config)


def as_of(sources: Sources, day: datetime, config: NpsConfig = DEFAULT) -> tuple[Sources, NpsConfig]:
    """What the sources held at the start of ``day``, and the settings of a
    build at the usual time of that day.  The mapping sheet and the stores
    are taken as they are."""
    start = F.lit(day).cast("timestamp_ntz")
    written = F.coalesce("customer_last_modification", "customer_registration_date")
    earlier = dataclasses.replace(
        sources,
        responses=sources.responses.filter(F.col("received_at") < start),
        transactions=sources.transactions.filter(F.col("order_date") < start),
        profiles=sources.profiles.filter(written.isNull() | (written < start)),
    )
    return earlier, dataclasses.replace(config, now=config.now_utc.replace(year=day.year, month=day.month, day=day.day))


def enrich(clean: DataFrame, lookups: Lookups, config: NpsConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map, enrich and score cleaned answers.

    ``keep`` carries columns of ``clean`` through (the streaming job keeps
    each row's source key); without it identical rows collapse.
    """
    config = config.resolved()
    # The calendar limits reporting dates; applying it before the joins
    # keeps out-of-range answers from being shuffled at all.
    clean = clean.filter(F.col("ref_date").between(F.lit(config.calendar_start), F.lit(config.calendar_end)))
    if keep:
        clean = clean.withColumn("_keep", F.struct(*keep))
    mapped = map_response_reasons(clean, lookups.mapping, config, collapse=False, carry=("_keep",) if keep else ())

    # Answers without a respondent id or order number cannot match; their
    # NULL keys are spread so they do not pile up on one reducer.
    spread = ["response_id", "reason", "comment"]
    # Stores come first: reports that use nothing else then skip the later joins.
    with_store = mapped.join(lookups.stores, F.col("store_id") == F.col("_s_store_id"), "left")
    with_profile = left_join_spreading_nulls(with_store, lookups.profiles, "customer_tax_id", "_p_tax_id", spread)
    with_order = left_join_spreading_nulls(with_profile, lookups.orders, "order_code", "_o_order_id", spread)

    # Rows that differ only in dropped lookup keys collapse in the last join,
    # before the columns that follow from others are added; spend is a
    # function of the tax id, so it joins after the collapse, on fewer rows.
    enriched = with_order.select(
        "response_id", "ref_date", "store_id", "store_name", "region_id", "district_name", "state", "store_type",
        "reason", "reason_score_band", "reason_group", "classification", "comment", "score",
        F.col("_p_tax_id").alias("tax_id"), "customer_gender", "_age", "order_datetime", F.col("_o_order_id").alias("order_id"),
        *(["_keep"] if keep else []),
    )
    with_spend = left_join_spreading_nulls(enriched, lookups.spend, "tax_id", "_t_tax_id", spread, distinct=True)

    flags = {f"{c}s": F.when(F.col("classification") == c, 1).otherwise(0).cast("bigint") for c in ("detractor", "neutral", "promoter")}
    ratio = nps_ratio("promoters", "neutrals", "detractors")
    scored = with_spend.withColumns(flags).withColumns({
        "date_modified": F.col("ref_date"),
        "month": F.trunc("ref_date", "month"),
        "age_band": age_band("_age"),
        "age": F.col("_age").cast("string"),
        "order_date": F.to_date("order_datetime"),
        "order_datetime_raw": F.col("order_datetime"),
        "order_date_converted": F.to_date("order_datetime"),
        "store_nps": round_score(ratio),
        "nps_band": nps_band(ratio, null_band="Excellence"),
        "nps_band_order": nps_band_order(ratio),
        "refreshed_at": F.lit(config.refreshed_at),
    })
    return scored.select(*[F.col(f"_keep.{k}").alias(k) for k in keep], *CONSOLIDATED_COLUMNS)
