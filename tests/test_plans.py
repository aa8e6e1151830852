"""Plan checks: every batch job stays on the JVM and never pairs all rows.

No Python evaluation node, no cartesian product and no nested-loop join
may appear in the physical plan of any batch job.
"""

import re

import pytest

from storepulse import jobs

BATCH_JOBS = [
    "clean_store_responses", "map_response_reasons", "normalize_reason_text", "parse_store_refs", "order_lookup",
    "current_profiles", "customer_trailing_spend", "nps_consolidated", "customer_latest_class", "orders_per_customer",
    "nps_period", "nps_monthly_trend", "nps_store_month", "nps_geography", "nps_cube_region_type", "nps_store_type",
    "nps_store_band_tiers", "nps_demographics", "top_bottom_stores", "top_reasons", "nps_month_variance",
    "nps_dense_grid", "nps_by_reason_group_month", "nps_rolling_3m_store", "nps_year_to_date", "store_rank_in_region",
    "nps_margin_of_error", "store_reason_pivot", "stores_without_responses", "customer_response_history",
    "class_transitions", "top_comment_terms", "nps_by_purchase_frequency", "spend_by_class", "high_value_detractors",
    "audit_journey_coverage", "audit_date_axis", "audit_store_refs", "reconcile_store_month", "audit_reason_match_tiers",
    "unmapped_reasons", "audit_mapping_conflicts", "audit_profile_match", "audit_tax_id_links", "audit_cutoff_rules",
    "audit_response_duplicates", "response_quality_summary", "audit_lookup_fanout", "answer_lag_histogram",
    "approx_respondents_store_month", "approx_ticket_quantiles", "store_nps_forecast", "store_month_variance",
    "reason_group_variance", "store_detractor_recovery", "store_forecast_backtest",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_on_the_jvm_without_pairing_rows(spark, data_root, name):
    df = getattr(jobs, name)(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan]


def test_trailing_window_reaches_the_scan(spark, data_root):
    df = jobs.customer_trailing_spend(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), IsNotNull(order_line_total_value), GreaterThanOrEqual(order_date" in plan


def test_consolidation_reads_comments_once(spark, data_root):
    """Only the answers need them, not the choice of order lines to look up."""
    plan = jobs.nps_consolidated(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[[^]]*\bcomment#", plan)) == 1
