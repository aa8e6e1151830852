"""The nightly refresh: replace the consolidated table, then rebuild the
purchase-frequency table from the stored consolidated table.

The clock is read once and shared by both builds.  Both writes go through
``sources.store``, so a rerun, or a rerun after a crash, leaves readers with
exactly the tables of one complete run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.config import DEFAULT, NpsConfig
from storepulse.plans.consolidated import CONSOLIDATED_COLUMNS, consolidate
from storepulse.plans.frequency import customer_latest_class, orders_per_customer, purchase_frequency
from storepulse.session import shared_dir
from storepulse.sources import store
from storepulse.sources.tables import Sources

CONSOLIDATED_TABLE = "nps_consolidated"
FREQUENCY_TABLE = "nps_purchase_frequency"


def default_root(spark: SparkSession) -> str:
    """Output tables live under the session's shared folder."""
    return f"{shared_dir(spark)}/nps_tables"


def full_refresh(spark: SparkSession, sources: Sources, root: str, config: NpsConfig = DEFAULT) -> dict[str, int]:
    config = config.resolved()
    written = {}
    written[CONSOLIDATED_TABLE] = store.replace_table(
        spark, consolidate(sources, config), root, CONSOLIDATED_TABLE, partition_by="month"
    )
    stored = read_output(spark, root, CONSOLIDATED_TABLE)
    orders = orders_per_customer(customer_latest_class(stored), sources.transactions, config)
    written[FREQUENCY_TABLE] = store.replace_table(spark, purchase_frequency(orders, config), root, FREQUENCY_TABLE)
    return written


def read_output(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stored output table, with its columns in their declared order.

    The consolidated table is stored partitioned by month, so report
    filters on ``month`` prune whole folders.
    """
    df = store.read_table(spark, root, table)
    return df.select(*CONSOLIDATED_COLUMNS) if table == CONSOLIDATED_TABLE else df
