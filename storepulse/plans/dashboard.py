"""Publishing the dashboard: one stored consolidated table, nine panels.

Every panel is a named table of its own and is computed from the stored
table, so the answers are cleaned and enriched once per refresh.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from storepulse.config import DEFAULT, NpsConfig
from storepulse.plans import frequency, reports
from storepulse.plans.consolidated import consolidate
from storepulse.sources.catalog import named_sources, replace_named

# The columns that identify a row of each panel.
PANEL_KEYS: dict[str, tuple[str, ...]] = {
    "nps_period": (),
    "nps_monthly_trend": ("month",),
    "top_reasons": ("classification", "rank"),
    "top_bottom_stores": ("side", "rank"),
    "nps_store_type": ("store_type",),
    "nps_store_band_tiers": ("tier",),
    "nps_geography": ("level", "region_id", "district_name"),
    "nps_demographics": ("customer_gender", "age_band"),
    "nps_purchase_frequency": ("classification", "frequency_band"),
}


def panels(consolidated: DataFrame, transactions: DataFrame, period: tuple[date, date], config: NpsConfig = DEFAULT) -> dict[str, DataFrame]:
    """Every panel over the stored consolidated table."""
    orders = frequency.orders_per_customer(frequency.customer_latest_class(consolidated), transactions, config)
    return {
        "nps_period": reports.nps_period(consolidated, *period),
        "nps_monthly_trend": reports.nps_monthly_trend(consolidated),
        "top_reasons": reports.top_reasons(consolidated),
        "top_bottom_stores": reports.top_bottom_stores(consolidated),
        "nps_store_type": reports.nps_store_type(consolidated),
        "nps_store_band_tiers": reports.nps_store_band_tiers(consolidated),
        "nps_geography": reports.nps_geography(consolidated),
        "nps_demographics": reports.nps_demographics(consolidated),
        "nps_purchase_frequency": frequency.purchase_frequency(orders, config),
    }


def publish(spark: SparkSession, source_db: str, target_db: str, period: tuple[date, date], config: NpsConfig = DEFAULT) -> dict[str, DataFrame]:
    """Rebuild ``<target_db>.nps_consolidated`` from the tables in
    ``source_db``, then replace each panel's table in ``target_db``; returns
    the panels as stored.  An empty panel replaces the old one as well."""
    config = config.resolved()
    sources = named_sources(spark, source_db)
    stored = replace_named(consolidate(sources, config), f"{target_db}.nps_consolidated")
    return {name: replace_named(df, f"{target_db}.{name}") for name, df in panels(stored, sources.transactions, period, config).items()}


def as_list(published: dict[str, DataFrame]) -> DataFrame:
    """All panels in one list: a row per panel row and number outside the
    panel's key, with up to three key values as text."""

    def rows(name: str, df: DataFrame) -> DataFrame:
        keys = PANEL_KEYS[name]
        dims = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (3 - len(keys))
        numbers = [f.name for f in df.schema if isinstance(f.dataType, NumericType) and f.name not in keys]
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers]))
        return df.select(F.lit(name).alias("panel"), *[d.alias(f"dim_{i}") for i, d in enumerate(dims, 1)], values.alias("_v")).select("panel", "dim_1", "dim_2", "dim_3", "_v.*")

    return reduce(DataFrame.unionByName, [rows(name, df) for name, df in published.items()])
