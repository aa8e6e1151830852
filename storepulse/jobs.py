"""Runnable jobs: each reads the input tables under ``data_dir`` and returns a
DataFrame (or, for refreshes, writes tables and returns what it wrote).

Every job takes ``(spark, data_dir)`` plus an optional ``NpsConfig``; the
default config pins the clock so reruns are reproducible.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from storepulse.config import DEFAULT, NpsConfig
from storepulse.plans import consolidated as consolidated_plan
from storepulse.plans import approx, audits, changes, customers, frequency, journeys, reasons, reports, responses
from storepulse.sources.tables import read_sources, read_table


def clean_store_responses(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Eligible physical-store answers, latest per order and reason, on time."""
    return responses.clean_store_responses(read_table(spark, data_dir, "nps_responses"), config)


def map_response_reasons(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Eligible answers with their standardized reason and match tier."""
    clean = responses.clean_store_responses(read_table(spark, data_dir, "nps_responses"), config)
    return reasons.map_response_reasons(clean, read_table(spark, data_dir, "reason_mapping"), config)


def normalize_reason_text(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Every distinct reason label with its cleaned forms."""
    return reasons.normalize_reason_text(read_table(spark, data_dir, "nps_responses"), read_table(spark, data_dir, "reason_mapping"))


def parse_store_refs(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Every distinct raw store reference with its parsed store code."""
    return responses.parse_store_refs(read_table(spark, data_dir, "nps_responses"), read_table(spark, data_dir, "dim_store"), config)


def order_lookup(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Orders with their times, tax id and linked account ids."""
    return customers.order_lookup(read_table(spark, data_dir, "sales_transactions"))


def current_profiles(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Current customer profile per tax id and brand."""
    return customers.current_profiles(read_table(spark, data_dir, "customer_profile"))


def customer_trailing_spend(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Average ticket and spending per tax id over the trailing months."""
    return customers.customer_trailing_spend(read_table(spark, data_dir, "sales_transactions"), config)


def nps_consolidated(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Build the 32-column consolidated response table, replace the stored
    table under the session's shared folder with it, and return the table
    as stored."""
    from storepulse.plans import refresh
    from storepulse.sources import store

    root = refresh.default_root(spark)
    rows = consolidated_plan.consolidate(read_sources(spark, data_dir), config)
    store.replace_table(spark, rows, root, refresh.CONSOLIDATED_TABLE, partition_by="month")
    return refresh.read_output(spark, root, refresh.CONSOLIDATED_TABLE)


def customer_latest_class(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Each respondent's class on their latest reporting date."""
    return frequency.customer_latest_class(_consolidated(spark, data_dir, config))


def orders_per_customer(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Trailing distinct orders per classified respondent."""
    sources = read_sources(spark, data_dir)
    latest = frequency.customer_latest_class(consolidated_plan.consolidate(sources, config))
    return frequency.orders_per_customer(latest, sources.transactions, config)


def nps_purchase_frequency(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Frequency bands per class, built from the stored consolidated table.

    Runs the full refresh into the session's shared folder and returns the
    frequency table as stored.
    """
    from storepulse.plans import refresh

    root = refresh.default_root(spark)
    refresh.full_refresh(spark, read_sources(spark, data_dir), root, config)
    return refresh.read_output(spark, root, "nps_purchase_frequency").orderBy("classification", "frequency_band")


def nps_full_refresh(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Rebuild and replace both output tables; one row per table written."""
    from storepulse.plans import refresh

    root = refresh.default_root(spark)
    written = refresh.full_refresh(spark, read_sources(spark, data_dir), root, config)
    return spark.createDataFrame(list(written.items()), "table_name string, row_count bigint")


# Reports over the consolidated table.

REPORT_PERIOD = (date(2026, 1, 1), date(2026, 9, 30))
COVERAGE_PERIOD = (date(2026, 7, 1), date(2026, 9, 30))
EARLIER_QUARTER = (date(2026, 4, 1), date(2026, 6, 30))
PUBLISHED = datetime(2026, 10, 1)


def _consolidated(spark: SparkSession, data_dir: str, config: NpsConfig) -> DataFrame:
    return consolidated_plan.consolidate(read_sources(spark, data_dir), config)


def nps_period(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Headline NPS of the reporting period (January to September 2026)."""
    return reports.nps_period(_consolidated(spark, data_dir, config), *REPORT_PERIOD)


def nps_monthly_trend(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Monthly NPS trend line."""
    return reports.nps_monthly_trend(_consolidated(spark, data_dir, config))


def nps_store_month(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """NPS per region, store and month."""
    return reports.nps_store_month(_consolidated(spark, data_dir, config))


def nps_geography(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """NPS per district with region subtotals and a grand total."""
    return reports.nps_geography(_consolidated(spark, data_dir, config))


def nps_cube_region_type(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """NPS for every region and store-type combination with subtotals."""
    return reports.nps_cube_region_type(_consolidated(spark, data_dir, config))


def nps_store_type(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Store count and NPS per store type."""
    return reports.nps_store_type(_consolidated(spark, data_dir, config))


def nps_store_band_tiers(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Stores grouped by their own NPS band."""
    return reports.nps_store_band_tiers(_consolidated(spark, data_dir, config))


def nps_demographics(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """NPS by gender and age band."""
    return reports.nps_demographics(_consolidated(spark, data_dir, config))


def top_bottom_stores(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Ten best and ten worst stores with at least 30 answers."""
    return reports.top_bottom_stores(_consolidated(spark, data_dir, config), k=10, min_responses=30)


def top_reasons(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Ten most frequent reasons of promoters and of detractors."""
    return reports.top_reasons(_consolidated(spark, data_dir, config), k=10)


def nps_month_variance(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Month-over-month change of the overall NPS."""
    return reports.nps_month_variance(reports.nps_monthly_trend(_consolidated(spark, data_dir, config)))


def nps_dense_grid(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Zero-filled daily grid per age band with a day total."""
    return reports.nps_dense_grid(_consolidated(spark, data_dir, config), config)


def nps_by_reason_group_month(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Monthly NPS counts per reason group."""
    return reports.nps_by_reason_group_month(_consolidated(spark, data_dir, config))


def nps_rolling_3m_store(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Rolling three-month NPS per store."""
    return reports.nps_rolling_3m_store(_consolidated(spark, data_dir, config))


def nps_year_to_date(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Cumulative year-to-date NPS at each month."""
    return reports.nps_year_to_date(_consolidated(spark, data_dir, config))


def store_rank_in_region(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Monthly store rank within its region, stores with 10+ answers."""
    return reports.store_rank_in_region(_consolidated(spark, data_dir, config), min_responses=10)


def nps_margin_of_error(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Each store's NPS with its 95% margin of error."""
    return reports.nps_margin_of_error(_consolidated(spark, data_dir, config))


def store_reason_pivot(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Detractor answers per store split by reason group."""
    return reports.store_reason_pivot(_consolidated(spark, data_dir, config))


def stores_without_responses(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Stores with no answer in the third quarter of 2026."""
    sources = read_sources(spark, data_dir)
    return reports.stores_without_responses(consolidated_plan.consolidate(sources, config), sources.stores, *COVERAGE_PERIOD)


def customer_response_history(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Per respondent answer history for follow-up."""
    return reports.customer_response_history(_consolidated(spark, data_dir, config))


def class_transitions(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """How customers move between classes from one answer to the next."""
    return reports.class_transitions(_consolidated(spark, data_dir, config))


def top_comment_terms(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Twenty most used comment words per class."""
    return reports.top_comment_terms(_consolidated(spark, data_dir, config), k=20)


def nps_by_purchase_frequency(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """NPS of respondents per purchase-frequency band."""
    return reports.nps_by_purchase_frequency(orders_per_customer(spark, data_dir, config), config)


def spend_by_class(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Trailing spend of respondents by latest class."""
    sources = read_sources(spark, data_dir)
    latest = frequency.customer_latest_class(consolidated_plan.consolidate(sources, config))
    return reports.spend_by_class(latest, customers.customer_trailing_spend(sources.transactions, config))


def high_value_detractors(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """The hundred highest-spending customers whose latest answer was a detractor."""
    sources = read_sources(spark, data_dir)
    latest = frequency.customer_latest_class(consolidated_plan.consolidate(sources, config))
    return reports.high_value_detractors(latest, customers.customer_trailing_spend(sources.transactions, config), k=100)


# Data-quality audits.


def audit_journey_coverage(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Rows kept and dropped by the journey filter per month and journey."""
    return audits.audit_journey_coverage(read_table(spark, data_dir, "nps_responses"), config)


def audit_date_axis(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Monthly answers by reporting date beside those by order date."""
    return audits.audit_date_axis(_consolidated(spark, data_dir, config))


def audit_store_refs(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Raw store references by category."""
    return audits.audit_store_refs(read_table(spark, data_dir, "nps_responses"), read_table(spark, data_dir, "dim_store"), config)


def reconcile_store_month(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Store-months where the consolidated table and the cleaned answers disagree."""
    sources = read_sources(spark, data_dir)
    return audits.reconcile_store_month(
        consolidated_plan.consolidate(sources, config), responses.clean_store_responses(sources.responses, config)
    )


def audit_reason_match_tiers(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Answers per month and reason match tier."""
    return audits.audit_reason_match_tiers(map_response_reasons(spark, data_dir, config))


def unmapped_reasons(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Backlog of reason texts no mapping tier matches."""
    clean = responses.clean_store_responses(read_table(spark, data_dir, "nps_responses"), config)
    mapped = reasons.map_response_reasons(
        clean, read_table(spark, data_dir, "reason_mapping"), config, collapse=False, keep_raw_reason=True
    )
    return audits.unmapped_reasons(mapped)


def audit_mapping_conflicts(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Legacy labels mapped to several standard outcomes for one class."""
    return audits.audit_mapping_conflicts(read_table(spark, data_dir, "reason_mapping"), config)


def audit_profile_match(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Why cleaned answers do or do not find a customer profile."""
    clean = responses.clean_store_responses(read_table(spark, data_dir, "nps_responses"), config, extra=("customer_ref",))
    return audits.audit_profile_match(clean, read_table(spark, data_dir, "customer_profile"), config)


def audit_tax_id_links(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Tax ids linked to several account ids."""
    return audits.audit_tax_id_links(read_table(spark, data_dir, "sales_transactions"))


def audit_cutoff_rules(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """The coded late-answer cutoff beside the literal business rule."""
    return audits.audit_cutoff_rules(read_table(spark, data_dir, "nps_responses"), config)


def audit_response_duplicates(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Replayed copies and displaced answers per answer month."""
    return audits.audit_response_duplicates(read_table(spark, data_dir, "nps_responses"), config)


def response_quality_summary(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Rows failing each data-quality rule."""
    return audits.response_quality_summary(read_table(spark, data_dir, "nps_responses"), config)


def audit_lookup_fanout(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Responses spread over several consolidated rows and why."""
    return audits.audit_lookup_fanout(_consolidated(spark, data_dir, config))


# Approximate summaries.


def approx_respondents_store_month(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Approximate distinct respondents per store and month."""
    return approx.approx_respondents_store_month(_consolidated(spark, data_dir, config))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Approximate median and 90th percentile of average ticket per latest class."""
    sources = read_sources(spark, data_dir)
    latest = frequency.customer_latest_class(consolidated_plan.consolidate(sources, config))
    return approx.approx_ticket_quantiles(latest, customers.customer_trailing_spend(sources.transactions, config))


def approx_top_reasons(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Reason texts given in at least 1% of eligible answers."""
    return approx.approx_top_reasons(clean_store_responses(spark, data_dir, config))


def ingest_responses(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Land ``<data_dir>/nps_responses.parquet`` into the typed response table
    under the session's shared folder and return the landed rows."""
    import hashlib

    from storepulse.session import shared_dir
    from storepulse.sources import ingest
    from storepulse.sources.tables import table_path

    source = table_path(data_dir, "nps_responses")
    root = f"{shared_dir(spark)}/landing/{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    ingest.ingest(spark, source, root)
    return ingest.landed_responses(spark, root)


# Streaming jobs: each processes what has arrived under ``data_dir`` (as a
# file stream, with a checkpoint in the session's shared folder) and returns
# the maintained table.


def latest_response_stream(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Eligible latest answers per order and reason, kept current by the answer stream."""
    from storepulse.streaming import jobs as streams

    return streams.read_output(spark, streams.run_answer_tables(spark, data_dir, config), "clean_answers")


def nps_daily_stream(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Daily NPS by reporting day, kept current by the answer stream."""
    from storepulse.streaming import jobs as streams

    return streams.read_output(spark, streams.run_answer_tables(spark, data_dir, config), "daily_nps")


def nps_consolidated_stream(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """The consolidated table kept current by the answer stream."""
    from storepulse.streaming import jobs as streams

    return streams.read_output(spark, streams.run_consolidated_stream(spark, data_dir, data_dir, config), "consolidated")


def customer_spend_stream(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Trailing spend per tax id, kept current by the order-line stream."""
    from storepulse.streaming import jobs as streams

    return streams.read_output(spark, streams.run_spend_stream(spark, data_dir, config), "customer_spend")


def late_arrival_monitor(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Arrivals and delays per arrival day, from the answer stream."""
    from storepulse.streaming import jobs as streams

    return streams.read_output(spark, streams.run_arrival_monitor(spark, data_dir), "arrivals")


def detractor_spike_alerts(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Store-days where detractors are half or more of on-time answers.

    The stream publishes each alert when its day closes; at the end of the
    input the still-open days are evaluated too, so the result covers every
    store-day.
    """
    from storepulse.streaming import jobs as streams

    root = streams.run_detractor_alerts(spark, data_dir, config)
    return streams.alert_windows(streams.read_output(spark, root, "alert_units", streams.ALERT_UNITS))


# Analytics: identity resolution, text similarity, models and forecasts.


def customer_identity_clusters(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Accounts grouped into identity clusters through shared tax ids."""
    from storepulse.analytics import identity

    return identity.customer_identity_clusters(
        read_table(spark, data_dir, "sales_transactions"), read_table(spark, data_dir, "customer_profile")
    )


def suggest_reason_mapping(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Closest standard label for each unmapped reason text."""
    from storepulse.analytics import similarity

    return similarity.suggest_reason_mapping(
        unmapped_reasons(spark, data_dir, config), read_table(spark, data_dir, "reason_mapping"), config
    )


def reason_text_clusters(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Unmapped reason texts grouped by similar wording."""
    from storepulse.analytics import similarity

    return similarity.reason_text_clusters(unmapped_reasons(spark, data_dir, config))


def comment_class_model(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Class predicted from the comment for held-out answers."""
    from storepulse.analytics import models

    return models.comment_class_model(_consolidated(spark, data_dir, config))


def detractor_propensity(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Each respondent's modelled probability of being a detractor."""
    from storepulse.analytics import models

    sources = read_sources(spark, data_dir)
    consolidated = consolidated_plan.consolidate(sources, config)
    latest = frequency.customer_latest_class(consolidated)
    features = models.customer_features(consolidated, latest, customers.customer_activity(sources.transactions, config))
    return models.detractor_propensity(features)


def store_nps_forecast(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Next-month NPS forecast per store."""
    from storepulse.analytics import forecast

    return forecast.store_nps_forecast(_consolidated(spark, data_dir, config))


def answer_lag_histogram(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Order-to-answer delay buckets per order month."""
    return audits.answer_lag_histogram(read_table(spark, data_dir, "nps_responses"), config)


def store_month_variance(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Month-over-month NPS change per store."""
    return reports.store_month_variance(_consolidated(spark, data_dir, config))


def reason_group_variance(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Month-over-month NPS change per reason group."""
    return reports.reason_group_variance(_consolidated(spark, data_dir, config))


def store_detractor_recovery(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Per store, what its detractors answered next."""
    return reports.store_detractor_recovery(_consolidated(spark, data_dir, config))


def store_forecast_backtest(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Error of the store NPS forecast on each store's last month, beside a
    naive last-month forecast."""
    from storepulse.analytics import forecast

    return forecast.forecast_backtest(_consolidated(spark, data_dir, config))


def nps_weekly_store(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Weekly NPS per store."""
    return changes.nps_weekly_store(_consolidated(spark, data_dir, config))


def nps_restatement(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Store-months that changed since they were published."""
    return changes.nps_restatement(read_table(spark, data_dir, "nps_responses"), PUBLISHED, config)


def nps_change_drivers(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """What each store added to the change of NPS since the quarter before."""
    return changes.nps_change_drivers(_consolidated(spark, data_dir, config), EARLIER_QUARTER, COVERAGE_PERIOD)


FIRST_MONDAY, LAST_MONDAY = date(2025, 1, 6), date(2026, 10, 12)


def nps_settling(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """How each month's NPS stood on every Monday, to tell when it is final."""
    return changes.nps_settling(read_table(spark, data_dir, "nps_responses"), FIRST_MONDAY, LAST_MONDAY, config)


def detractor_drivers(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """How much each trait of store, customer and order changes the odds of a
    detractor."""
    from storepulse.analytics import drivers

    return drivers.detractor_drivers(_consolidated(spark, data_dir, config), read_table(spark, data_dir, "sales_transactions"))


def respondent_weights(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Respondents weighted to stand for all buying customers."""
    from storepulse.analytics import weights

    sources = read_sources(spark, data_dir)
    latest = frequency.customer_latest_class(_consolidated(spark, data_dir, config))
    return weights.respondent_weights(latest, sources.profiles, sources.transactions, config)


# The published dashboard, and answers seen together with purchases.

SPEND_ANSWERS = (date(2025, 1, 1), date(2026, 7, 2))
NEXT_QUARTER, LAST_QUARTER = date(2026, 7, 1), date(2026, 4, 1)


def nps_dashboard_publish(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT, database: str = "storepulse") -> DataFrame:
    """Rebuild and publish the consolidated table and every dashboard panel
    as named tables of ``database``; returns the panels in one list."""
    from storepulse.plans import dashboard
    from storepulse.sources import catalog

    catalog.register_folder(spark, data_dir, f"{database}_sources")
    return dashboard.as_list(dashboard.publish(spark, f"{database}_sources", database, REPORT_PERIOD, config))


def spend_around_answer(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Purchases in the 90 days before and after an answer, per class."""
    sources = read_sources(spark, data_dir)
    return journeys.spend_around_answer(consolidated_plan.consolidate(sources, config), sources.transactions, *SPEND_ANSWERS)


def customer_360(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Purchases and answers of each real customer across accounts."""
    sources = read_sources(spark, data_dir)
    return journeys.customer_360(sources.responses, sources.transactions, sources.profiles, config)


def profile_at_answer(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Each answer with the customer's profile as of its reporting date."""
    return journeys.profile_at_answer(read_table(spark, data_dir, "nps_responses"), read_table(spark, data_dir, "customer_profile"), config)


def store_response_rates(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Orders, sales and share of answered orders per store and month."""
    tables = [read_table(spark, data_dir, t) for t in ("nps_responses", "sales_transactions", "order_stores")]
    return journeys.store_response_rates(*tables, config)


def recover_answer_stores(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Answers with the store that sold their order where theirs is unknown."""
    tables = [read_table(spark, data_dir, t) for t in ("nps_responses", "order_stores", "dim_store")]
    return journeys.recover_answer_stores(*tables, config)


def anonymized_release(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT, secret: str | None = None) -> DataFrame:
    """Store a release of the consolidated answers that identifies nobody.
    Without a ``secret`` a new one is drawn and forgotten."""
    import secrets

    from storepulse.plans import refresh, release
    from storepulse.sources import store

    rows = release.anonymized_release(nps_consolidated(spark, data_dir, config), secret or secrets.token_hex(32), config)
    root = refresh.default_root(spark)
    store.replace_table(spark, rows, root, "anonymized_release")
    return store.read_table(spark, root, "anonymized_release")


def respondents_any_period(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Estimated distinct respondents per region and any run of months."""
    from storepulse.plans import refresh, respondents
    from storepulse.sources import store

    root = refresh.default_root(spark)
    store.replace_table(spark, respondents.daily_summaries(_consolidated(spark, data_dir, config)), root, "respondent_summaries")
    return respondents.respondents_any_period(store.read_table(spark, root, "respondent_summaries"), config.calendar_start, config.calendar_end.replace(day=1))


def reconcile_by_digest(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Answers that differ between the table as of ``PUBLISHED`` and now."""
    from storepulse.operators.digests import changed_keys
    from storepulse.session import stored

    sources = read_sources(spark, data_dir)
    earlier, before = consolidated_plan.as_of(sources, PUBLISHED, config)
    builds = [stored(consolidated_plan.consolidate(*build), "build") for build in ((earlier, before), (sources, config))]
    return changed_keys(*builds, key="response_id", groups=["store_id", "month"], ignore=("refreshed_at",))


def nps_change_significance(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """Month-over-month changes of NPS with their 95% interval."""
    from storepulse.analytics import significance

    return significance.nps_change_significance(_consolidated(spark, data_dir, config))


def repurchase_propensity(spark: SparkSession, data_dir: str, config: NpsConfig = DEFAULT) -> DataFrame:
    """How likely each customer is to buy in the third quarter of 2026."""
    from storepulse.analytics import repurchase

    tables = [read_table(spark, data_dir, t) for t in ("nps_responses", "sales_transactions")]
    return repurchase.repurchase_propensity(*tables, NEXT_QUARTER, LAST_QUARTER, config)
