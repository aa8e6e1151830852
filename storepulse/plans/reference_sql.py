"""Reference SQL for DuckDB: an independent, unoptimized statement of what
each job returns, used by the tests to check the Spark plans.

Each ``sql/<name>.sql`` file reads the input tables (as views under their
own names) and, where it builds on another job, that job's name.  ``query``
inlines those dependencies as common table expressions.

The cleaning of the answers has no SQL: its rules are tested on small rows
built for each of them.  Statements of later steps read its result as one
more table, ``given`` by whoever runs them.
"""

from __future__ import annotations

from importlib import resources

# Results read as tables: cleaned answers, alone and with the raw respondent id.
GIVEN = ("clean_store_responses", "clean_responses_with_ref")

# Jobs whose reference SQL reads other jobs' results.
DEPENDS_ON: dict[str, tuple[str, ...]] = {
    "map_response_reasons": ("normalize_reason_text", "clean_store_responses"),
    "nps_consolidated": ("map_response_reasons", "current_profiles", "order_lookup", "customer_trailing_spend"),
    "customer_latest_class": ("nps_consolidated",),
    "orders_per_customer": ("customer_latest_class",),
    "nps_month_variance": ("nps_monthly_trend",),
    "nps_by_purchase_frequency": ("orders_per_customer",),
    "spend_by_class": ("customer_latest_class", "customer_trailing_spend"),
    "high_value_detractors": ("customer_latest_class", "customer_trailing_spend"),
    "reconcile_store_month": ("nps_consolidated", "clean_store_responses"),
    "audit_reason_match_tiers": ("map_response_reasons",),
    "unmapped_reasons": ("clean_store_responses",),
    "audit_profile_match": ("clean_responses_with_ref", "current_profiles"),
    "latest_response_stream": ("clean_store_responses",),
    "nps_daily_stream": ("clean_store_responses",),
    "customer_spend_stream": ("customer_trailing_spend",),
    "reason_group_variance": ("nps_by_reason_group_month",),
    "spend_around_answer": ("nps_consolidated",),
    "profile_at_answer": ("clean_store_responses",),
    "store_response_rates": ("clean_store_responses",),
    "recover_answer_stores": ("clean_store_responses",),
}

# Reports that read only the consolidated table.
for _name in (
    "nps_period", "nps_monthly_trend", "nps_store_month", "nps_geography", "nps_cube_region_type",
    "nps_store_type", "nps_store_band_tiers", "nps_demographics", "top_bottom_stores", "top_reasons",
    "nps_dense_grid", "nps_by_reason_group_month", "nps_rolling_3m_store", "nps_year_to_date",
    "store_rank_in_region", "nps_margin_of_error", "store_reason_pivot", "stores_without_responses",
    "customer_response_history", "class_transitions", "top_comment_terms", "audit_date_axis",
    "audit_lookup_fanout", "store_month_variance", "store_detractor_recovery",
):
    DEPENDS_ON[_name] = ("nps_consolidated",)


def available() -> list[str]:
    folder = resources.files("storepulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL of ``name`` alone, comments dropped."""
    text = resources.files("storepulse.plans").joinpath("sql", f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _ordered_dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS_ON.get(name, ()):
        if dep not in seen:
            _ordered_dependencies(dep, seen)
            seen.append(dep)
    return seen


def given(name: str) -> list[str]:
    """The results that the statement of ``name`` reads beside the input tables."""
    return [d for d in _ordered_dependencies(name, []) if d in GIVEN]


def query(name: str) -> str:
    """One statement for ``name`` over the input tables and what is ``given``."""
    deps = [d for d in _ordered_dependencies(name, []) if d not in GIVEN]
    body = statement(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{statement(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
