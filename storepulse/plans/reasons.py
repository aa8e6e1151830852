"""Standardizing free-text reasons through the legacy-to-standard sheet.

Matching runs in three tiers, each tried only when the earlier ones found
nothing for the answer's class:

1. normalized reason = normalized legacy label,
2. the same without ``/ , ( )``,
3. normalized reason = normalized standard label (already migrated).

The sheet is tiny and does not grow, so it is collapsed to one row per
(tier, match key, class) holding the array of distinct outcomes.  Answers
then take three broadcast hash joins against that one table (no shuffle)
and explode the outcome array of the first tier that matched; several
matching sheet rows give one output row each, identical outcomes only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.config import DEFAULT, NpsConfig
from storepulse.functions.text import normalize_reason, normalize_reason_no_punct, sentence_case
from storepulse.operators.joins import has_at_most

DEFAULT_SCORE_BANDS = {"detractor": "0-6", "neutral": "7-8", "promoter": "9-10"}

MAPPED_COLUMNS = (
    "response_id", "ref_date", "order_date_raw", "order_code", "reason", "reason_score_band",
    "reason_group", "match_tier", "classification", "comment", "score", "store_id", "customer_tax_id",
)


def class_score_band(classification: str = "classification"):
    c = F.col(classification)
    expr = None
    for cls, band in DEFAULT_SCORE_BANDS.items():
        expr = F.when(c == cls, F.lit(band)) if expr is None else expr.when(c == cls, F.lit(band))
    return expr


def normalize_reason_text(responses: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every distinct reason text with its normalized, punctuation-free and
    sentence-case forms."""
    texts = (
        responses.select(F.col("reason").alias("raw"))
        .unionByName(mapping.select(F.col("old_reason").alias("raw")))
        .unionByName(mapping.select(F.col("new_reason").alias("raw")))
        .filter(F.col("raw").isNotNull())
        .distinct()
    )
    return texts.select(
        "raw",
        normalize_reason("raw").alias("normalized"),
        normalize_reason_no_punct("raw").alias("no_punct"),
        sentence_case("raw").alias("sentence_case"),
    )


def channel_mapping(mapping: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Sheet rows of the configured channel with their match keys."""
    return mapping.filter(F.col("channel") == F.lit(config.channel)).select(
        F.lower("base_classification").alias("cls"),
        normalize_reason("old_reason").alias("old_norm"),
        normalize_reason_no_punct("old_reason").alias("old_no_punct"),
        normalize_reason("new_reason").alias("new_norm"),
        "new_reason",
        "score_band",
        "reason_group",
    )


def tier_table(mapping: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """One row per (tier, match key, class) with the tier's distinct outcomes.

    Each sheet row contributes its key for every tier: tier 1 the normalized
    legacy label, tier 2 the same without punctuation, tier 3 the normalized
    standard label.  One aggregation over the tiny sheet builds all tiers.
    """
    sheet = channel_mapping(mapping, config)
    outcome = F.struct(
        sentence_case("new_reason").alias("reason"),
        F.col("new_reason").isNull().alias("keep_text"),
        F.coalesce(F.col("score_band"), class_score_band("cls")).alias("score_band"),
        "reason_group",
    )
    keys = F.array(
        F.struct(F.lit(1).alias("tier"), F.col("old_norm").alias("k")),
        F.struct(F.lit(2).alias("tier"), F.col("old_no_punct").alias("k")),
        F.struct(F.lit(3).alias("tier"), F.col("new_norm").alias("k")),
    )
    per_key = sheet.select("cls", outcome.alias("outcome"), F.explode(keys).alias("_key")).filter(F.col("_key.k").isNotNull())
    return per_key.groupBy(F.col("_key.tier").alias("tier"), F.col("_key.k").alias("k"), "cls").agg(
        F.array_sort(F.collect_set("outcome")).alias("outcomes")
    )


def map_response_reasons(
    clean: DataFrame,
    mapping: DataFrame,
    config: NpsConfig = DEFAULT,
    collapse: bool = True,
    keep_raw_reason: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Add the standard reason, its score band, reason group and match tier.

    Two spellings of one reason in one answer can map to the same standard
    reason; ``collapse`` removes such identical rows.  Callers that
    deduplicate later anyway pass ``collapse=False`` to save a shuffle.
    ``keep_raw_reason`` appends the answer's own text as ``raw_reason``;
    ``carry`` columns of ``clean`` are passed through unchanged.
    """
    table = tier_table(mapping, config)
    # The table has at most three rows per sheet row; one broadcast serves
    # all three joins.
    if has_at_most(mapping, config.broadcast_max_rows):
        table = F.broadcast(table)
    probe = clean.withColumns({"_norm": normalize_reason("reason"), "_no_punct": normalize_reason_no_punct("reason")})

    def tier_join(df: DataFrame, tier: int, key: str, when=None) -> DataFrame:
        t = table.select(
            F.col("tier").alias(f"_t{tier}"), F.col("k").alias(f"_k{tier}"),
            F.col("cls").alias(f"_c{tier}"), F.col("outcomes").alias(f"tier{tier}"),
        )
        cond = (F.col(key) == F.col(f"_k{tier}")) & (F.col("classification") == F.col(f"_c{tier}")) & (F.col(f"_t{tier}") == tier)
        return df.join(t, cond if when is None else when & cond, "left")

    j1 = tier_join(probe, 1, "_norm")
    j2 = tier_join(j1, 2, "_no_punct", F.col("tier1").isNull())
    j2 = tier_join(j2, 3, "_norm", F.col("tier1").isNull() & F.col("tier2").isNull())
    tier = (
        F.when(F.col("tier1").isNotNull(), F.lit(1))
        .when(F.col("tier2").isNotNull(), F.lit(2))
        .when(F.col("tier3").isNotNull(), F.lit(3))
        .cast("bigint")
    )
    fallback_text = sentence_case(F.coalesce(F.col("reason"), F.lit("No response")))
    matched = F.coalesce("tier1", "tier2", "tier3")
    # A sheet row without a standard label keeps the answer's own text, so
    # outcomes are resolved per answer and deduplicated once more.
    resolved = F.array_distinct(
        F.transform(
            matched,
            lambda o: F.struct(
                F.when(o["keep_text"], fallback_text).otherwise(o["reason"]).alias("reason"),
                o["score_band"].alias("score_band"),
                o["reason_group"].alias("reason_group"),
            ),
        )
    )
    exploded = j2.withColumn("match_tier", tier).withColumn("_hit", F.explode_outer(resolved))
    mapped = exploded.select(
        "response_id",
        "ref_date",
        "order_date_raw",
        "order_code",
        F.coalesce(F.col("_hit.reason"), fallback_text).alias("reason"),
        F.coalesce(F.col("_hit.score_band"), class_score_band()).alias("reason_score_band"),
        F.col("_hit.reason_group").alias("reason_group"),
        "match_tier",
        "classification",
        "comment",
        "score",
        "store_id",
        "customer_tax_id",
        *([F.col("reason").alias("raw_reason")] if keep_raw_reason else []),
        *carry,
    )
    return mapped.distinct() if collapse else mapped
