"""Laws the jobs must keep whatever the data."""

from datetime import date

from pyspark.sql import functions as F

from bags import bag
from storepulse import jobs
from storepulse.config import NpsConfig
from storepulse.plans import reports
from storepulse.plans.consolidated import consolidate
from storepulse.sources.tables import Sources, read_sources


def test_result_does_not_depend_on_partitioning_or_row_order(spark, data_root):
    sources = read_sources(spark, str(data_root / "odd"))
    shuffled = Sources(
        responses=sources.responses.repartition(7, "comment").sortWithinPartitions(F.rand(3)),
        transactions=sources.transactions.repartition(5),
        profiles=sources.profiles.repartition(3, "brand"),
        stores=sources.stores,
        mapping=sources.mapping.repartition(2),
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = bag(consolidate(shuffled, NpsConfig()).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == bag(consolidate(sources, NpsConfig()).collect())


def test_monthly_counts_sum_to_the_period(spark, data_root):
    cons = jobs.nps_consolidated(spark, str(data_root / "sf0.01"))
    trend = reports.nps_monthly_trend(cons).filter(F.col("month").between(date(2026, 1, 1), date(2026, 9, 1)))
    sums = trend.agg(*[F.sum(c).alias(c) for c in ("promoters", "neutrals", "detractors")]).first()
    period = reports.nps_period(cons, date(2026, 1, 1), date(2026, 9, 30)).first()
    assert (sums.promoters, sums.neutrals, sums.detractors) == (period.promoters, period.neutrals, period.detractors)


def test_dense_grid_is_complete_and_day_total_dominates(spark, data_root):
    grid = jobs.nps_dense_grid(spark, str(data_root / "sf0.01"))
    assert grid.count() == 730 * 8
    totals = grid.filter("age_band = 'ALL'").select("ref_date", *[F.col(c).alias(f"all_{c}") for c in ("promoters", "neutrals", "detractors")])
    bands = grid.filter("age_band <> 'ALL'").join(totals, "ref_date")
    assert bands.filter("promoters > all_promoters OR neutrals > all_neutrals OR detractors > all_detractors").count() == 0


def test_year_to_date_never_decreases_within_a_year(spark, data_root):
    ytd = jobs.nps_year_to_date(spark, str(data_root / "sf0.01")).orderBy("month").collect()
    for prev, cur in zip(ytd, ytd[1:]):
        if prev.month.year == cur.month.year:
            assert cur.promoters >= prev.promoters and cur.neutrals >= prev.neutrals and cur.detractors >= prev.detractors


def test_reconcile_reports_missing_and_differing_keys(spark):
    from storepulse.operators.reconcile import reconcile

    # Built rows, made up for the test.
    left = spark.createDataFrame([(1, 10), (2, 20), (None, 5)], "k bigint, v bigint")
    right = spark.createDataFrame([(1, 10), (2, 21), (3, 1), (None, 5)], "k bigint, v bigint")
    got = sorted((r.k, r.left_v, r.right_v) for r in reconcile(left, right, ["k"], ["v"]).collect())
    assert got == [(2, 20, 21), (3, None, 1)]


def test_sql_functions_match_the_column_functions(spark):
    from storepulse.functions.sql import register
    from storepulse.functions.text import normalize_reason, normalize_reason_no_punct, sentence_case

    register(spark)
    # Made-up reason texts with invisible characters and odd spacing.
    texts = spark.createDataFrame([(" fila​\tgrande ",), ("Preço / qualidade",), (None,), ("",)], "t string")
    texts.createOrReplaceTempView("reason_texts")
    via_sql = spark.sql("SELECT normalize_reason(t) AS n, normalize_reason_no_punct(t) AS p, sentence_case(t) AS s FROM reason_texts")
    via_cols = texts.select(normalize_reason("t").alias("n"), normalize_reason_no_punct("t").alias("p"), sentence_case("t").alias("s"))
    assert bag(via_sql.collect()) == bag(via_cols.collect())


def test_month_variance_does_not_bridge_gaps(spark):
    from storepulse.plans.reports import nps_month_variance

    # Built monthly scores of two stores; store 2 has no March.
    trend = spark.createDataFrame(
        [(1, date(2026, 1, 1), 10.0), (1, date(2026, 2, 1), 30.0), (2, date(2026, 2, 1), 50.0), (2, date(2026, 4, 1), 20.0),
         (None, date(2026, 1, 1), 5.0), (None, date(2026, 2, 1), None)],
        "store_id bigint, month date, nps double",
    )
    got = {(r.store_id, r.month): (r.prev_nps, r.variance) for r in nps_month_variance(trend, ("store_id",)).collect()}
    assert got == {
        (1, date(2026, 1, 1)): (None, None), (1, date(2026, 2, 1)): (10.0, 20.0),
        (2, date(2026, 2, 1)): (None, None), (2, date(2026, 4, 1)): (None, None),
        (None, date(2026, 1, 1)): (None, None), (None, date(2026, 2, 1)): (5.0, None),
    }


def test_spreading_null_keys_never_matches_them(spark):
    from storepulse.operators.joins import left_join_spreading_nulls

    # Built rows; the right side even holds a key shaped like a spread key.
    left = spark.createDataFrame([(1, "a"), (2, None), (3, None), (4, "b")], "id bigint, k string")
    right = spark.createDataFrame([("a", "A"), ("\u00000", "X"), (None, "N")], "rk string, v string")
    got = sorted((r.id, r.v) for r in left_join_spreading_nulls(left, right, "k", "rk", ["id"]).collect())
    assert got == [(1, "A"), (2, None), (3, None), (4, None)]


def test_broadcast_only_behind_a_size_check(spark):
    from storepulse.operators.joins import has_at_most, small_side

    df = spark.range(10)
    assert has_at_most(df, 10) and not has_at_most(df, 9)
    assert small_side(df, 9) is df
    assert "broadcast" in small_side(df, 10)._jdf.queryExecution().logical().toString().lower()
