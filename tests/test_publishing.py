"""Named dashboard tables and the anonymous release."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.plans.dashboard import PANEL_KEYS
from storepulse.plans.release import anonymized_release
from storepulse.sources import catalog
from storepulse.sources.schemas import SCHEMAS


def test_every_panel_is_a_table_that_a_new_run_replaces(spark, data_root):
    listed = jobs.nps_dashboard_publish(spark, str(data_root / "sf0.001"), database="board")
    assert listed.count() == listed.select("panel", "dim_1", "dim_2", "dim_3", "measure").distinct().count() > 50
    # Panels without rows are tables as well, but have no entry in the list.
    assert {r.panel for r in listed.select("panel").distinct().collect()} == {p for p in PANEL_KEYS if spark.table(f"board.{p}").count()}
    month = spark.sql("SELECT * FROM board.nps_monthly_trend ORDER BY month DESC LIMIT 1").first()
    same = jobs.nps_monthly_trend(spark, str(data_root / "sf0.001")).filter(F.col("month") == month.month).first()
    assert month == same
    [entry] = listed.filter((F.col("panel") == "nps_monthly_trend") & (F.col("dim_1") == str(month.month)) & (F.col("measure") == "nps")).collect()
    assert entry.value == month.nps and entry.dim_2 is None

    # No answers any more: the panels are replaced by empty ones, or by a total of nothing.
    none = spark.createDataFrame([], SCHEMAS["nps_responses"])
    catalog.replace_named(none, "board_sources.nps_responses")
    from storepulse.plans.dashboard import publish

    publish(spark, "board_sources", "board", jobs.REPORT_PERIOD)
    assert spark.sql("SELECT count(*) FROM board.nps_consolidated").first()[0] == 0
    assert all(spark.table(f"board.{p}").count() == (p in ("nps_period", "nps_geography")) for p in PANEL_KEYS)


def test_a_table_can_change_its_columns(spark):
    catalog.replace_named(spark.range(3), "board.shape")
    got = catalog.replace_named(spark.range(2).withColumn("more", F.lit("x")), "board.shape")
    assert got.columns == ["id", "more"] and got.count() == 2


@pytest.fixture(scope="module")
def consolidated(spark, data_root):
    return jobs.nps_consolidated(spark, str(data_root / "sf0.001"))


def test_release_keeps_the_scores_and_hides_who_and_where(spark, consolidated):
    secret = "made up for this test"
    released = anonymized_release(consolidated, secret)
    original, rows = consolidated.collect(), released.collect()
    assert len(original) == len(rows)

    def scores(table, *columns):
        sums = defaultdict(lambda: [0, 0, 0])
        for r in table:
            for i, c in enumerate(("promoters", "neutrals", "detractors")):
                sums[tuple(r[k] is not None if k in ("store", "district", "store_id", "district_name") else r[k] for k in columns[1:]), r[columns[0]]][i] += r[c]
        return sorted(map(str, sums.values()))

    assert scores(original, "store_id", "month") == scores(rows, "store", "month")
    assert scores(original, "district_name", "month") == scores(rows, "district", "month")
    for column, label in (("store", "Loja"), ("district", "Distrito")):
        numbers = sorted(int(v.removeprefix(f"{label} ")) for v in {r[column] for r in rows} - {None})
        assert numbers == list(range(1, len(numbers) + 1))
    for key, source in (("answer_key", "response_id"), ("customer_key", "tax_id")):
        assert len({r[key] for r in rows}) == len({r[source] for r in original})
    values = {str(v) for r in rows for v in r}
    assert secret not in values and not values & {str(r.tax_id) for r in original if r.tax_id}
    assert all(r.reason is None for r in rows if r.reason_group is None)


def test_another_secret_gives_other_keys_and_numbers(spark, consolidated):
    releases = [anonymized_release(consolidated, f"made up for this test {i}").select("answer_key", "store").distinct().collect() for i in (0, 0, 1)]
    keys = [{r.answer_key for r in release} for release in releases]
    assert keys[0] == keys[1] and not keys[0] & keys[2]
    with pytest.raises(ValueError):
        anonymized_release(consolidated, "short")
