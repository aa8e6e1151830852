"""Dashboard reports over the consolidated response table.

Shared rules: counts are distinct response ids per exact class spelling, so
fan-out rows of one answer never count twice; ``nps`` is rounded half away
from zero; a NULL score gets a NULL band.  The per-row ``store_nps`` is
never averaged.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.config import CLASSES, DEFAULT, NpsConfig
from storepulse.functions.scoring import AGE_BANDS, ALL_BANDS, frequency_band, nps_ratio, round_score
from storepulse.operators.counts import canonical_class, class_counts, with_nps
from storepulse.operators.sequences import consecutive_pairs

COUNT_COLUMNS = ("promoters", "neutrals", "detractors")


def nps_period(consolidated: DataFrame, start: date, end: date) -> DataFrame:
    """Headline counts, NPS and band for an inclusive date range."""
    rows = consolidated.filter(F.col("date_modified").between(F.lit(start), F.lit(end)))
    counts = class_counts(rows, [], respondents=True)
    return with_nps(counts).select(*COUNT_COLUMNS, "respondents", "nps", "nps_band")


def nps_monthly_trend(consolidated: DataFrame) -> DataFrame:
    return with_nps(class_counts(consolidated, ["month"])).select("month", *COUNT_COLUMNS, "nps", "nps_band")


def nps_store_month(consolidated: DataFrame) -> DataFrame:
    keys = ["region_id", "store_id", "month"]
    return with_nps(class_counts(consolidated, keys)).select(*keys, *COUNT_COLUMNS, "nps", "nps_band")


def _levels(consolidated: DataFrame, levels: list[tuple[list[str], dict[str, Column]]], all_keys: list[str]) -> DataFrame:
    """Union of class counts at several grouping levels.

    Each level deduplicates at its own grain, so a response spanning two
    groups counts once in their common subtotal.  ``levels`` pairs the
    grouping keys with the literal columns that tag the level.
    """
    out = None
    for keys, tags in levels:
        counts = class_counts(consolidated, keys)
        for k in all_keys:
            if k not in keys:
                counts = counts.withColumn(k, F.lit(None).cast(consolidated.schema[k].dataType))
        counts = counts.withColumns(tags)
        out = counts if out is None else out.unionByName(counts)
    return out


def nps_geography(consolidated: DataFrame) -> DataFrame:
    """Districts, region subtotals and the grand total, told apart by level."""
    keys = ["region_id", "district_name"]
    levels = [
        (["region_id", "district_name"], {"level": F.lit("district")}),
        (["region_id"], {"level": F.lit("region")}),
        ([], {"level": F.lit("total")}),
    ]
    return with_nps(_levels(consolidated, levels, keys)).select("level", *keys, *COUNT_COLUMNS, "nps", "nps_band")


def nps_cube_region_type(consolidated: DataFrame) -> DataFrame:
    """Every combination of region and store type, with all subtotals."""
    keys = ["region_id", "store_type"]
    levels = [
        (["region_id", "store_type"], {"region_all": F.lit(False), "type_all": F.lit(False)}),
        (["region_id"], {"region_all": F.lit(False), "type_all": F.lit(True)}),
        (["store_type"], {"region_all": F.lit(True), "type_all": F.lit(False)}),
        ([], {"region_all": F.lit(True), "type_all": F.lit(True)}),
    ]
    out = with_nps(_levels(consolidated, levels, keys), band=False)
    return out.select("region_all", "type_all", *keys, *COUNT_COLUMNS, "nps")


def nps_store_type(consolidated: DataFrame) -> DataFrame:
    """Store count and NPS per store type, NULL type included."""
    counts = class_counts(consolidated, ["store_type"])
    stores = consolidated.groupBy(F.col("store_type").alias("_type")).agg(F.count_distinct("store_id").alias("stores"))
    joined = counts.join(stores, counts["store_type"].eqNullSafe(stores["_type"]), "left")
    return with_nps(joined).select("store_type", "stores", *COUNT_COLUMNS, "nps", "nps_band")


def store_scores(consolidated: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per-store class counts, respondents and unrounded score."""
    keys = keys or ["store_id"]
    rows = consolidated.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    counts = class_counts(rows, keys)
    total = F.col("promoters") + F.col("neutrals") + F.col("detractors")
    return counts.withColumn("respondents", total).withColumn("score", nps_ratio(*COUNT_COLUMNS))


def nps_store_band_tiers(consolidated: DataFrame) -> DataFrame:
    """Stores grouped by their own NPS band, with the tier's pooled NPS."""
    per_store = store_scores(consolidated).select(
        F.col("store_id").alias("_tier_store"),
        F.when(F.col("score").isNull(), F.lit("None"))
        .when(F.col("score") < 0, F.lit("Critical"))
        .when(F.col("score") <= 50, F.lit("Quality"))
        .otherwise(F.lit("Excellence"))
        .alias("tier"),
    )
    tiered = consolidated.join(per_store, F.col("store_id") == F.col("_tier_store"), "inner")
    pooled = class_counts(tiered, ["tier"])
    stores = per_store.groupBy(F.col("tier").alias("_t")).agg(F.count("*").alias("stores"))
    joined = pooled.join(stores, pooled["tier"] == stores["_t"], "inner")
    return with_nps(joined, band=False).select("tier", "stores", *COUNT_COLUMNS, "nps")


def nps_demographics(consolidated: DataFrame) -> DataFrame:
    keys = ["customer_gender", "age_band"]
    return with_nps(class_counts(consolidated, keys)).select(*keys, *COUNT_COLUMNS, "nps", "nps_band")


def _top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank.

    ``limit`` after ``orderBy`` keeps a bounded top-k per task and merges
    those, so only ``k`` rows ever meet in one place for the ranking.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_bottom_stores(consolidated: DataFrame, k: int = 10, min_responses: int = 30) -> DataFrame:
    """Best and worst ``k`` stores by NPS among stores with enough answers."""
    eligible = store_scores(consolidated).filter(F.col("respondents") >= min_responses)
    top = _top_k(eligible, [F.col("score").desc(), F.col("store_id").asc()], k).withColumn("side", F.lit("top"))
    bottom = _top_k(eligible, [F.col("score").asc(), F.col("store_id").asc()], k).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select(
        "side", "rank", "store_id", F.col("respondents").cast("bigint").alias("respondents"), round_score(F.col("score")).alias("nps")
    )


def top_reasons(consolidated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent reasons of promoters and of detractors.

    The per-class ranking filters on ``row_number() <= k``, which Spark
    evaluates as a partial top-k before the shuffle.
    """
    rows = consolidated.filter(F.col("classification").isin("promoter", "detractor"))
    per_reason = (
        rows.select("classification", "reason", "response_id").distinct()
        .groupBy("classification", "reason").agg(F.count("*").alias("responses"))
    )
    totals = rows.groupBy(F.col("classification").alias("_cls")).agg(F.count_distinct("response_id").alias("_total"))
    w = Window.partitionBy("classification").orderBy(F.col("responses").desc(), F.col("reason").asc())
    ranked = per_reason.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k)
    joined = ranked.join(totals, ranked["classification"] == totals["_cls"], "inner")
    share = round_score(F.try_divide(F.col("responses").cast("double"), F.col("_total").cast("double")) * 100, 1)
    return joined.select("classification", "rank", "reason", F.col("responses").cast("bigint").alias("responses"), share.alias("share"))


def nps_month_variance(trend: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Change from the calendar month before, per ``keys`` (for example a
    store or a reason group); a gap month is not bridged.

    ``trend`` has one row per ``keys`` and month with its ``nps``.
    """
    prev = trend.select(
        *[F.col(k).alias(f"_p_{k}") for k in keys], F.add_months("month", 1).alias("_next"), F.col("nps").alias("prev_nps")
    )
    cond = trend["month"] == prev["_next"]
    for k in keys:
        cond = cond & trend[k].eqNullSafe(prev[f"_p_{k}"])
    joined = trend.join(prev, cond, "left")
    return joined.select(*keys, "month", "nps", "prev_nps", (F.col("nps") - F.col("prev_nps")).alias("variance"))


def calendar(spark_df: DataFrame, start: date, end: date) -> DataFrame:
    """Every day of ``[start, end]`` with every age band and the day total.

    Generated with ``sequence`` and ``explode``; no join is involved.
    """
    bands = F.array(*[F.lit(b) for b in (*AGE_BANDS, ALL_BANDS)])
    one = spark_df.sparkSession.range(1)
    return one.select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("ref_date")).select(
        "ref_date", F.explode(bands).alias("age_band")
    )


def nps_dense_grid(consolidated: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """Zero-filled daily counts per age band plus the day total."""
    keys = ["date_modified", "age_band"]
    by_band = class_counts(consolidated, keys)
    by_day = class_counts(consolidated, ["date_modified"]).withColumn("age_band", F.lit(ALL_BANDS))
    counts = by_band.unionByName(by_day).withColumnsRenamed({"date_modified": "_day", "age_band": "_band"})
    grid = calendar(consolidated, config.calendar_start, config.calendar_end)
    joined = grid.join(counts, (grid["ref_date"] == counts["_day"]) & (grid["age_band"] == counts["_band"]), "left")
    filled = joined.select("ref_date", "age_band", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    return with_nps(filled, band=False)


def nps_by_reason_group_month(consolidated: DataFrame) -> DataFrame:
    keys = ["month", "reason_group"]
    return with_nps(class_counts(consolidated, keys), band=False).select(*keys, *COUNT_COLUMNS, "nps")


def nps_rolling_3m_store(consolidated: DataFrame) -> DataFrame:
    """Per store and month with answers: distinct answers of that month and
    the two calendar months before.

    Each (store, answer) unit is copied into the three windows it belongs to
    and deduplicated there, which keeps the count exact without a range join.
    """
    rows = consolidated.filter(F.col("store_id").isNotNull())
    units = rows.select("store_id", "month", "response_id", canonical_class().alias("_cls")).distinct()
    spread = units.select(
        "store_id",
        F.explode(F.array(*[F.add_months("month", i) for i in range(3)])).alias("month"),
        "response_id",
        "_cls",
    ).withColumnRenamed("_cls", "classification")
    counts = class_counts(spread, ["store_id", "month"])
    present = rows.select(F.col("store_id").alias("_s"), F.col("month").alias("_m")).distinct()
    kept = counts.join(present, (counts["store_id"] == present["_s"]) & (counts["month"] == present["_m"]), "left_semi")
    return with_nps(kept, band=False).select("store_id", "month", *COUNT_COLUMNS, "nps")


def nps_year_to_date(consolidated: DataFrame) -> DataFrame:
    """Cumulative distinct answers from January to each month with rows.

    An answer enters the year-to-date count in the first month it appears
    that year, so a running sum of first appearances over at most twelve
    months per year gives the exact distinct count.
    """
    units = consolidated.select(
        F.year("month").alias("_year"), "month", "response_id", canonical_class().alias("_cls")
    ).filter(F.col("_cls").isNotNull())
    first = units.groupBy("_year", "response_id", "_cls").agg(F.min("month").alias("month"))
    new = first.groupBy("month").agg(*[F.count_if(F.col("_cls") == c).alias(f"_new_{c}") for c in CLASSES])
    months = consolidated.select("month").distinct()
    joined = months.join(new, "month", "left")
    w = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = joined.select(
        "month", *[F.sum(F.coalesce(F.col(f"_new_{c}"), F.lit(0))).over(w).cast("bigint").alias(c + "s") for c in CLASSES]
    )
    return with_nps(running, band=False).select("month", *COUNT_COLUMNS, "nps")


def store_rank_in_region(consolidated: DataFrame, min_responses: int = 10) -> DataFrame:
    """Monthly rank of each store's NPS within its region (ties share)."""
    scores = store_scores(consolidated, ["region_id", "month", "store_id"]).filter(F.col("respondents") >= min_responses)
    w = Window.partitionBy("region_id", "month").orderBy(F.col("score").desc())
    return scores.select(
        "region_id", "month", "store_id", F.col("respondents").cast("bigint").alias("respondents"),
        round_score(F.col("score")).alias("nps"), F.rank().over(w).cast("bigint").alias("rank"),
    )


def nps_margin_of_error(consolidated: DataFrame) -> DataFrame:
    """Each store's unrounded NPS with its 95% margin of error."""
    s = store_scores(consolidated).filter(F.col("respondents") > 0)
    n = F.col("respondents").cast("double")
    p, d = F.col("promoters").cast("double"), F.col("detractors").cast("double")
    variance = ((p + d) / n - F.pow((p - d) / n, 2)) / n
    margin = F.lit(1.96 * 100) * F.sqrt(F.greatest(variance, F.lit(0.0)))
    return s.select("store_id", F.col("respondents").cast("bigint").alias("respondents"), (F.lit(100.0) * (p - d) / n).alias("nps"), margin.alias("margin"))


def store_reason_pivot(consolidated: DataFrame) -> DataFrame:
    """Per store, detractor answers per reason group as columns."""
    groups = {"operacao": "Operação", "pessoas": "Pessoas", "comercial": "Comercial", "infraestrutura": "Infraestrutura"}
    rows = consolidated.filter(F.col("store_id").isNotNull() & (F.col("classification") == "detractor"))
    bucket = F.lit("other")
    for name, label in reversed(list(groups.items())):
        bucket = F.when(F.col("reason_group") == label, F.lit(name)).otherwise(bucket)
    units = rows.select("store_id", bucket.alias("_bucket"), "response_id").distinct()
    per_group = units.groupBy("store_id").pivot("_bucket", [*groups, "other"]).agg(F.count(F.lit(1)))
    detractors = rows.select(F.col("store_id").alias("_s"), "response_id").distinct().groupBy("_s").agg(F.count("*").alias("detractors"))
    joined = detractors.join(per_group, detractors["_s"] == per_group["store_id"], "inner")
    return joined.select(
        "store_id", F.col("detractors").cast("bigint").alias("detractors"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in [*groups, "other"]],
    )


def stores_without_responses(consolidated: DataFrame, stores: DataFrame, start: date, end: date) -> DataFrame:
    """Store-dimension ids with no consolidated answer in ``[start, end]``."""
    answered = consolidated.filter(
        F.col("store_id").isNotNull() & F.col("date_modified").between(F.lit(start), F.lit(end))
    ).select(F.col("store_id").alias("_s")).distinct()
    dim = stores.groupBy("store_id").agg(F.count("*").cast("bigint").alias("dim_rows"))
    return dim.join(answered, dim["store_id"] == answered["_s"], "left_anti")


def customer_response_history(consolidated: DataFrame) -> DataFrame:
    """Per respondent: answers, first and last dates, class counts, latest class.

    Three aggregates by tax id joined on their shared partitioning; every one
    of them is map-side combined, so a respondent with a huge share of the
    answers (the till's placeholder id) does not overload a task.
    """
    rows = consolidated.filter(F.col("tax_id").isNotNull())
    classes = class_counts(rows, ["tax_id"])
    answers = rows.select("tax_id", "response_id").distinct().groupBy("tax_id").agg(F.count("*").cast("bigint").alias("answers"))
    latest_key = F.struct("date_modified", "response_id", "classification")
    dates = rows.groupBy("tax_id").agg(
        F.min("date_modified").alias("first_date"),
        F.max("date_modified").alias("last_date"),
        F.max(F.when(F.col("classification").isin(*CLASSES), latest_key)).alias("_latest"),
    )
    joined = answers.join(dates, "tax_id").join(classes, "tax_id")
    return joined.select(
        "tax_id", "answers", "first_date", "last_date", *COUNT_COLUMNS, F.col("_latest.classification").alias("last_class")
    )


def class_transitions(consolidated: DataFrame) -> DataFrame:
    """Counts of consecutive class pairs in each customer's answer sequence.

    Sequences are split per customer and day (``operators.sequences``), so
    no task ever holds all answers of one customer, however many they gave.
    """
    units = consolidated.filter(F.col("tax_id").isNotNull() & F.col("classification").isin(*CLASSES)).select(
        "tax_id", "date_modified", "response_id", "classification"
    ).distinct()
    pairs = consecutive_pairs(units, "tax_id", "date_modified", ["response_id", "classification"], ["classification"])
    return pairs.groupBy(F.col("from_classification").alias("from_class"), F.col("to_classification").alias("to_class")).agg(
        F.count("*").cast("bigint").alias("transitions"), F.count_distinct("tax_id").cast("bigint").alias("customers")
    )


def store_detractor_recovery(consolidated: DataFrame) -> DataFrame:
    """Per store: detractor answers given there that were followed by
    another answer of the same customer, and the class of that next answer.

    Answers are distinct (customer, date, answer, class, store) with a known
    customer and a standard class, ordered by date, answer id, class and
    store.  ``recovered`` counts next answers that were promoters.
    """
    units = consolidated.filter(
        F.col("tax_id").isNotNull() & F.col("classification").isin(*CLASSES) & F.col("store_id").isNotNull()
    ).select("tax_id", "date_modified", "response_id", "classification", "store_id").distinct()
    pairs = consecutive_pairs(
        units, "tax_id", "date_modified", ["response_id", "classification", "store_id"], ["classification", "store_id"]
    ).filter(F.col("from_classification") == "detractor")
    return pairs.groupBy(F.col("from_store_id").alias("store_id")).agg(
        F.count("*").cast("bigint").alias("followed_up"),
        F.count_distinct("tax_id").cast("bigint").alias("customers"),
        F.count_if(F.col("to_classification") == "promoter").cast("bigint").alias("recovered"),
        F.count_if(F.col("to_classification") == "neutral").cast("bigint").alias("neutral_next"),
        F.count_if(F.col("to_classification") == "detractor").cast("bigint").alias("detractor_again"),
    )


def top_comment_terms(consolidated: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words used in most answers' comments, per class.

    Words are maximal runs of Unicode letters of length three or more, after
    lowercasing.
    """
    rows = consolidated.filter(F.col("comment").isNotNull() & F.col("classification").isin(*CLASSES))
    # Words are extracted row by row and only (class, answer, word) triples
    # are deduplicated, so the comments themselves are never shuffled.
    words = rows.select(
        "classification", "response_id",
        F.explode(F.array_distinct(F.regexp_extract_all(F.lower("comment"), F.lit(r"\p{L}{3,}"), 0))).alias("term"),
    ).distinct()
    counts = words.groupBy("classification", "term").agg(F.count("*").cast("bigint").alias("responses"))
    w = Window.partitionBy("classification").orderBy(F.col("responses").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k)
    return ranked.select("classification", "rank", "term", "responses")


def nps_by_purchase_frequency(orders: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """NPS of respondents per purchase-frequency band."""
    banded = orders.withColumn("frequency_band", frequency_band("order_count", config.zero_orders_label))
    counts = banded.groupBy("frequency_band").agg(
        F.count("*").cast("bigint").alias("customers"),
        *[F.count_if(F.col("classification") == c).cast("bigint").alias(c + "s") for c in CLASSES],
    )
    ratio = F.try_divide((F.col("promoters") - F.col("detractors")).cast("double"), F.col("customers").cast("double")) * 100
    return counts.select("frequency_band", "customers", *COUNT_COLUMNS, round_score(ratio).alias("nps"))


def spend_by_class(latest_class: DataFrame, spend: DataFrame) -> DataFrame:
    """Trailing spend profile of respondents by their latest class."""
    s = spend.select(F.col("tax_id").alias("_t"), "avg_ticket", "spending", F.lit(True).alias("_has"))
    joined = latest_class.join(s, latest_class["tax_id"] == s["_t"], "left")
    return joined.groupBy("classification").agg(
        F.count("*").cast("bigint").alias("customers"),
        F.count("_has").cast("bigint").alias("with_spend"),
        F.avg("avg_ticket").alias("avg_ticket_mean"),
        F.sum("spending").cast("decimal(38,2)").alias("spending_total"),
    )


def high_value_detractors(latest_class: DataFrame, spend: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-spending customers whose latest answer was a detractor."""
    detractors = latest_class.filter(F.col("classification") == "detractor")
    s = spend.filter(F.col("spending").isNotNull()).select(F.col("tax_id").alias("_t"), "avg_ticket", "spending")
    joined = detractors.join(s, detractors["tax_id"] == s["_t"], "inner")
    top = _top_k(joined, [F.col("spending").desc(), F.col("tax_id").asc()], k)
    return top.select("rank", "tax_id", "spending", "avg_ticket", "last_date")


def store_month_variance(consolidated: DataFrame) -> DataFrame:
    """Month-over-month NPS change per store (answers without a store left out)."""
    monthly = with_nps(class_counts(consolidated.filter(F.col("store_id").isNotNull()), ["store_id", "month"]), band=False)
    return nps_month_variance(monthly, ("store_id",))


def reason_group_variance(consolidated: DataFrame) -> DataFrame:
    """Month-over-month NPS change per reason group (NULL group included)."""
    return nps_month_variance(nps_by_reason_group_month(consolidated), ("reason_group",))
