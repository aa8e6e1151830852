"""The nightly refresh replaces both tables atomically and reruns cleanly."""

import tempfile

from bags import bag
from storepulse.config import NpsConfig
from storepulse.plans import refresh
from storepulse.plans.consolidated import consolidate
from storepulse.sources import store
from storepulse.sources.tables import read_sources


def test_rerun_and_interrupted_run_leave_one_complete_result(spark, data_root):
    sources = read_sources(spark, str(data_root / "odd"))
    root = tempfile.mkdtemp(prefix="refresh-")
    first = refresh.full_refresh(spark, sources, root, NpsConfig())
    # A run that stopped after writing data but before committing it.
    partial = consolidate(sources, NpsConfig()).limit(5)
    store.write_uncommitted(partial, root, refresh.CONSOLIDATED_TABLE, "99999999T999999999999-stopped")
    assert store.read_table(spark, root, refresh.CONSOLIDATED_TABLE).count() == first[refresh.CONSOLIDATED_TABLE]
    second = refresh.full_refresh(spark, sources, root, NpsConfig())
    assert first == second
    stored = refresh.read_output(spark, root, refresh.CONSOLIDATED_TABLE)
    expected_types = [(f.name, f.dataType) for f in consolidate(sources, NpsConfig()).schema]
    assert [(f.name, f.dataType) for f in stored.schema] == expected_types
    assert bag(stored.collect()) == bag(consolidate(sources, NpsConfig()).collect())
    freq = store.read_table(spark, root, refresh.FREQUENCY_TABLE)
    assert freq.count() == second[refresh.FREQUENCY_TABLE]


def test_frequency_bands_sum_to_class_totals(spark, data_root):
    from pyspark.sql import functions as F

    from storepulse import jobs

    freq = jobs.nps_purchase_frequency(spark, str(data_root / "sf0.01"))
    sums = freq.groupBy("classification").agg(F.sum("customer_count").alias("s"), F.first("total_customers_by_classification").alias("t"))
    assert all(r.s == r.t for r in sums.collect())


def test_zero_order_label_separates_non_buyers(spark):
    from storepulse.plans.frequency import purchase_frequency

    # Built rows, made up for the test.
    orders = spark.createDataFrame(
        [("a", "promoter", 0), ("b", "promoter", 1), ("c", "promoter", 9)], "tax_id string, classification string, order_count bigint"
    )
    default = {r.frequency_band: r.customer_count for r in purchase_frequency(orders).collect()}
    split = {r.frequency_band: r.customer_count for r in purchase_frequency(orders, NpsConfig(zero_orders_label="0x")).collect()}
    assert default == {"1x": 1, "7x or more": 2}
    assert split == {"0x": 1, "1x": 1, "7x or more": 1}


def test_an_empty_result_replaces_a_partitioned_table(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a")], "n long, month string")
    store.replace_table(spark, rows, str(tmp_path), "t", partition_by="month")
    assert store.replace_table(spark, rows.filter("n > 1"), str(tmp_path), "t", partition_by="month") == 0
    after = store.read_table(spark, str(tmp_path), "t")
    assert after.columns == ["n", "month"] and after.count() == 0
