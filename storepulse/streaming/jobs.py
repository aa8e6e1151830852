"""Streaming jobs over survey answers and order lines.

Each job reads its input folder as a file stream with the declared schema
and keeps its tables through ``maintained.maintain``: one committed version
per micro-batch, skipped on replay, so a restart from the checkpoint neither
loses nor doubles input.  After the whole input is processed each table
equals its batch counterpart over the same rows.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.config import DEFAULT, NpsConfig
from storepulse.functions.keys import order_line_tax_id, parse_store_id
from storepulse.operators.counts import class_counts, with_nps
from storepulse.plans import consolidated as consolidated_plan
from storepulse.plans.customers import trailing_lines
from storepulse.plans.responses import eligible_responses, finish_clean, latest_answers, reason_key
from storepulse.sources import store
from storepulse.sources.schemas import NPS_RESPONSES
from storepulse.sources.tables import read_sources
from storepulse.streaming.maintained import check_source, maintain, read_latest, stream_root, table_stream

LATEST_STATE = "latest_answers"


def _merge_latest(config: NpsConfig):
    """New latest-answer state: keys the batch did not touch keep their row
    (an anti join against the batch's few keys, which adaptive execution
    broadcasts, so the state is not shuffled); touched keys are re-decided
    from their previous row and the batch's answers."""

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        moved = _moved_keys(batch, config)
        same_key = F.col("external_id").eqNullSafe(F.col("_m_ext")) & (reason_key() == F.col("_m_key"))
        untouched = previous.join(moved, same_key, "left_anti")
        contenders = previous.join(moved, same_key, "left_semi").unionByName(eligible_responses(batch, config))
        return untouched.unionByName(latest_answers(contenders, config))

    return merge


def _moved_keys(batch: DataFrame, config: NpsConfig) -> DataFrame:
    """(order number, reason key) of the eligible answers in a batch: the
    keys whose latest answer may have changed."""
    return eligible_responses(batch, config).select(
        F.col("external_id").alias("_m_ext"), reason_key().alias("_m_key")
    ).distinct()


def run_answer_tables(spark: SparkSession, source_dir: str, config: NpsConfig = DEFAULT, max_files_per_trigger: int | None = None) -> str:
    """Keep the latest eligible answer per order and reason, the cleaned
    answers and the daily NPS table current with the answer stream.

    A batch rebuilds the cleaned rows of the keys it touched only, and
    recounts only the reporting days those rows leave or enter.
    """
    check_source(spark, source_dir, "nps_responses")
    root = stream_root(spark, "answer_tables", source_dir, config)

    def derive(state: DataFrame, batch: DataFrame) -> dict[str, DataFrame]:
        moved = _moved_keys(batch, config)
        on_state = F.col("external_id").eqNullSafe(F.col("_m_ext")) & (reason_key() == F.col("_m_key"))
        fresh = finish_clean(state.join(moved, on_state, "left_semi"), config)
        previous = read_latest(spark, root, "clean_answers", fresh.schema, LATEST_STATE)
        on_clean = F.col("order_code").eqNullSafe(F.col("_m_ext").cast("string")) & (reason_key() == F.col("_m_key"))
        leaving = previous.join(moved, on_clean, "left_semi")
        clean = previous.join(moved, on_clean, "left_anti").unionByName(fresh)
        days = leaving.select("ref_date").unionByName(fresh.select("ref_date")).distinct().withColumnRenamed("ref_date", "_day")
        recount = with_nps(class_counts(clean.join(days, F.col("ref_date") == F.col("_day"), "left_semi"), ["ref_date"]), band=False)
        recount = recount.select("ref_date", "promoters", "neutrals", "detractors", "nps")
        daily = read_latest(spark, root, "daily_nps", recount.schema, LATEST_STATE)
        daily = daily.join(days, F.col("ref_date") == F.col("_day"), "left_anti").unionByName(recount)
        return {"clean_answers": clean, "daily_nps": daily}

    stream = table_stream(spark, source_dir, "nps_responses", max_files_per_trigger)
    maintain(spark, stream, root, LATEST_STATE, NPS_RESPONSES, _merge_latest(config), derive)
    return root


def run_consolidated_stream(
    spark: SparkSession, source_dir: str, lookup_dir: str, config: NpsConfig = DEFAULT, max_files_per_trigger: int | None = None
) -> str:
    """Keep the consolidated table current with the answer stream.

    Each micro-batch rebuilds the rows of the order/reason keys it touched
    from the new latest answers (retracting the keys' previous rows, which a
    displaced answer leaves behind) and keeps all other keys' rows, so the
    enrichment joins only ever see the batch's keys.  The lookups (profiles,
    order times, trailing spend, stores, sheet) come from the static tables
    in ``lookup_dir``; the costly ones are written once per run so
    micro-batches never rescan the order lines.
    """
    check_source(spark, source_dir, "nps_responses")
    root = stream_root(spark, "consolidated_stream", source_dir, lookup_dir, config)
    sources = read_sources(spark, lookup_dir)
    built = consolidated_plan.build_lookups(sources, config)
    run = store.new_run_id()
    lookups = consolidated_plan.Lookups(
        mapping=sources.mapping,
        profiles=_materialize(spark, built.profiles, root, "lookup_profiles", run),
        orders=_materialize(spark, built.orders, root, "lookup_orders", run),
        stores=built.stores,
        spend=_materialize(spark, built.spend, root, "lookup_spend", run),
    )

    key_cols = ("external_id", "_reason_key")

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("_reason_key", reason_key())

    def derive(state: DataFrame, batch: DataFrame) -> dict[str, DataFrame]:
        # Keys whose latest answer may have moved in this batch: their rows
        # are rebuilt from the new state, every other key keeps its rows.
        moved = _moved_keys(batch, config)
        same_key = F.col("external_id").eqNullSafe(F.col("_m_ext")) & (F.col("_reason_key") == F.col("_m_key"))
        latest = keyed(state).join(moved, same_key, "left_semi")
        clean = finish_clean(latest, config, extra=key_cols)
        fresh = consolidated_plan.enrich(clean, lookups, config, keep=key_cols).drop("refreshed_at")
        previous = read_latest(spark, root, "consolidated_rows", fresh.schema, LATEST_STATE)
        kept = previous.join(moved, same_key, "left_anti")
        rows = kept.unionByName(fresh)
        published = rows.drop(*key_cols).distinct().withColumn("refreshed_at", F.lit(_wall_clock(config)))
        return {"consolidated_rows": rows, "consolidated": published}

    stream = table_stream(spark, source_dir, "nps_responses", max_files_per_trigger)
    maintain(spark, stream, root, LATEST_STATE, NPS_RESPONSES, _merge_latest(config), derive)
    return root


def _materialize(spark: SparkSession, df: DataFrame, root: str, name: str, run: str) -> DataFrame:
    store.replace_table(spark, df, root, name, run_id=run)
    return store.read_run(spark, root, name, run)


def _wall_clock(config: NpsConfig) -> datetime:
    """Business-local time of an update, in whole seconds, labelled UTC."""
    local = datetime.now(timezone.utc).astimezone(ZoneInfo(config.timezone)).replace(tzinfo=None)
    return local.replace(microsecond=0, tzinfo=timezone.utc)


SPEND_STATE = T.StructType([
    T.StructField("tax_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("spending", T.DecimalType(28, 2)),
])


def run_spend_stream(spark: SparkSession, source_dir: str, config: NpsConfig = DEFAULT, max_files_per_trigger: int | None = None) -> str:
    """Keep trailing spend per tax id current with the order-line stream.

    State is one row per (tax id, order) with its summed value, far smaller
    than the lines; ``as_of`` is fixed for the run, so the window does not
    move while it runs.
    """
    check_source(spark, source_dir, "sales_transactions")
    root = stream_root(spark, "spend_stream", source_dir, config)

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        lines = trailing_lines(batch, config).select(order_line_tax_id().alias("tax_id"), "order_id", "order_line_total_value")
        partial = lines.groupBy("tax_id", "order_id").agg(F.sum("order_line_total_value").cast("decimal(28,2)").alias("spending"))
        keys = partial.select(F.col("tax_id").alias("_k_tax"), F.col("order_id").alias("_k_order"))
        same_key = F.col("tax_id").eqNullSafe(F.col("_k_tax")) & (F.col("order_id") == F.col("_k_order"))
        # Only the (tax id, order) keys of the batch are re-summed.
        untouched = previous.join(keys, same_key, "left_anti")
        touched = previous.join(keys, same_key, "left_semi").unionByName(partial)
        summed = touched.groupBy("tax_id", "order_id").agg(F.sum("spending").cast("decimal(28,2)").alias("spending"))
        return untouched.unionByName(summed)

    def derive(state: DataFrame, batch: DataFrame) -> dict[str, DataFrame]:
        per_customer = state.groupBy("tax_id").agg(
            F.sum("spending").cast("decimal(28,2)").alias("spending"), F.count("*").alias("_orders")
        )
        spend = per_customer.select(
            "tax_id", F.try_divide(F.col("spending").cast("double"), F.col("_orders").cast("double")).alias("avg_ticket"), "spending"
        )
        return {"customer_spend": spend}

    stream = table_stream(spark, source_dir, "sales_transactions", max_files_per_trigger)
    maintain(spark, stream, root, "order_spend", SPEND_STATE, merge, derive)
    return root


COPIES_STATE = T.StructType([*NPS_RESPONSES.fields, T.StructField("copies", T.LongType())])


def _delay_micros() -> F.Column:
    return F.expr("timestampdiff(MICROSECOND, survey_answered_at, received_at)")


def run_arrival_monitor(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Per arrival day: rows, distinct rows, late rows and the largest delay.

    Identical rows share ``received_at``, so they fall on one arrival day;
    the state keeps each distinct row once with its number of copies.
    """
    check_source(spark, source_dir, "nps_responses")
    root = stream_root(spark, "arrival_monitor", source_dir)
    columns = NPS_RESPONSES.fieldNames()

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        partial = batch.groupBy(*columns).agg(F.count("*").cast("bigint").alias("copies"))
        # Copies of a row share its arrival day, so only the batch's days
        # are re-counted; other days' rows are kept as they are.
        days = partial.select(F.to_date("received_at").alias("_day")).distinct()
        same_day = F.to_date("received_at").eqNullSafe(F.col("_day"))
        untouched = previous.join(days, same_day, "left_anti")
        touched = previous.join(days, same_day, "left_semi").unionByName(partial)
        return untouched.unionByName(touched.groupBy(*columns).agg(F.sum("copies").cast("bigint").alias("copies")))

    def derive(state: DataFrame, batch: DataFrame) -> dict[str, DataFrame]:
        delay = _delay_micros()
        per_day = state.groupBy(F.to_date("received_at").alias("day")).agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count("*").cast("bigint").alias("distinct_rows"),
            F.count_if(F.coalesce(delay > F.lit(24 * 3600 * 1_000_000), F.lit(False))).cast("bigint").alias("late_rows"),
            (F.max(delay) / F.lit(3600 * 1_000_000.0)).alias("max_delay_hours"),
        )
        return {"arrivals": per_day}

    stream = table_stream(spark, source_dir, "nps_responses", max_files_per_trigger)
    maintain(spark, stream, root, "distinct_answers", COPIES_STATE, merge, derive)
    return root


ALERT_UNITS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("id", T.LongType()),
    T.StructField("is_detractor", T.BooleanType()),
    T.StructField("last_received", T.TimestampNTZType()),
])


ALERTS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("answers", T.LongType()),
    T.StructField("detractors", T.LongType()),
    T.StructField("share", T.DoubleType()),
])


def run_detractor_alerts(
    spark: SparkSession,
    source_dir: str,
    config: NpsConfig = DEFAULT,
    min_answers: int = 5,
    threshold: float = 0.5,
    lateness_hours: int = 48,
    max_files_per_trigger: int | None = None,
) -> str:
    """Alert on store-days where detractors are at least ``threshold`` of
    the on-time answers.

    A row counts for its answer day unless it was received more than
    ``lateness_hours`` after that day ended.  The stream's clock is the
    latest ``received_at`` seen; a day whose deadline the clock has passed
    is closed, and its alert is published then.  State keeps one row per
    (store, day, answer), plus one clock row with NULL keys.
    """
    check_source(spark, source_dir, "nps_responses")
    root = stream_root(spark, "detractor_alerts", source_dir, config, min_answers, threshold, lateness_hours)
    deadline = F.timestamp_add("HOUR", F.lit(24 + lateness_hours), F.col("day").cast("timestamp_ntz"))

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        rows = eligible_responses(batch, config).select(
            parse_store_id("store_ref").alias("store_id"),
            F.to_date("survey_answered_at").alias("day"),
            "id",
            (F.col("classification") == "detractor").alias("is_detractor"),
            F.col("received_at").alias("last_received"),
        ).filter(F.col("store_id").isNotNull() & F.col("day").isNotNull())
        on_time = rows.filter(F.col("last_received") <= deadline)
        clock = batch.agg(F.max("received_at").alias("last_received")).select(
            F.lit(None).cast("bigint").alias("store_id"), F.lit(None).cast("date").alias("day"),
            F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("boolean").alias("is_detractor"), "last_received",
        )
        unit_keys = ["store_id", "day", "id", "is_detractor"]
        fresh = on_time.unionByName(clock).groupBy(*unit_keys).agg(F.max("last_received").alias("last_received"))
        keys = fresh.select(*[F.col(k).alias(f"_k_{k}") for k in unit_keys])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in unit_keys])
        # Only units the batch saw again (and the clock row) are re-decided.
        untouched = previous.join(keys, same, "left_anti")
        touched = previous.join(keys, same, "left_semi").unionByName(fresh)
        return untouched.unionByName(touched.groupBy(*unit_keys).agg(F.max("last_received").alias("last_received")))

    def derive(state: DataFrame, batch: DataFrame) -> dict[str, DataFrame]:
        clock = state.filter(F.col("store_id").isNull()).agg(F.max("last_received")).first()[0]
        windows = alert_windows(state, min_answers, threshold)
        closed = windows.filter(F.timestamp_add("HOUR", F.lit(24 + lateness_hours), F.col("day").cast("timestamp_ntz")) < F.lit(clock))
        # Published alerts are never revised: only newly closed days are added.
        published = read_latest(spark, root, "alerts", ALERTS, "alert_units")
        fresh = closed.join(published.select("store_id", "day"), ["store_id", "day"], "left_anti")
        return {"alerts": published.unionByName(fresh)}

    stream = table_stream(spark, source_dir, "nps_responses", max_files_per_trigger)
    maintain(spark, stream, root, "alert_units", ALERT_UNITS, merge, derive)
    return root


def alert_windows(units: DataFrame, min_answers: int = 5, threshold: float = 0.5) -> DataFrame:
    """Store-days whose on-time answers meet the alert rule."""
    per_day = units.filter(F.col("store_id").isNotNull()).groupBy("store_id", "day").agg(
        F.count_distinct("id").alias("answers"),
        F.count_distinct(F.when(F.col("is_detractor"), F.col("id"))).alias("detractors"),
    )
    share = F.col("detractors").cast("double") / F.col("answers").cast("double")
    return per_day.select(
        "store_id", "day", F.col("answers").cast("bigint"), F.col("detractors").cast("bigint"), share.alias("share")
    ).filter((F.col("answers") >= min_answers) & (F.col("share") >= threshold))


def read_output(spark: SparkSession, root: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    if schema is None:
        return store.read_table(spark, root, table)
    return read_latest(spark, root, table, schema)
