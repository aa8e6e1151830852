"""Customers across accounts, respondents of any period, differences between
builds, real changes of NPS and repurchases, on built rows (made up for the
tests) and against plain recounts."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.analytics.repurchase import repurchase_propensity
from storepulse.analytics.significance import nps_change_significance
from storepulse.operators.digests import changed_keys
from storepulse.plans.journeys import customer_360
from storepulse.plans.respondents import daily_summaries, respondents_any_period, respondents_between
from storepulse.sources.schemas import CUSTOMER_PROFILE, NPS_RESPONSES, SALES_TRANSACTIONS
from storepulse.sources.tables import read_table


def row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def answer(i, ref, word, day=1):
    return row(NPS_RESPONSES, id=i, external_id=i, journey="physical", store_ref="7", customer_ref=ref, reason="Fila", classification=word, score=5,
               survey_answered_at=datetime(2026, 3, day), order_created_at=datetime(2026, 3, 1), received_at=datetime(2026, 3, 28))


def line(order, account, cpf=None, cnpj=None, value=10, day=datetime(2026, 2, 1)):
    return row(SALES_TRANSACTIONS, order_id=order, order_date=day, order_line_total_value=value, customer_id=account, customer_cpf=cpf, customer_cnpj=cnpj)


def test_a_customer_is_all_accounts_that_share_tax_ids(spark):
    lines = [
        line("1", 5, "00000000123"), line("1", 5, "00000000123"), line("1", 6, "00000000123", value=2), line("2", 6, cnpj="12345678901234"),
        line("3", 9, "77"), line("4", 9, "77", day=datetime(2025, 1, 1)), line("5", 8, "00000000000"), line("6", 7, "00000000000", value=None),
    ]
    answers = [answer(1, 123, "promoter", 2), answer(2, 12345678901234, "detractor", 2), answer(3, 77, "Promoter"), answer(4, 0, "neutral"), answer(5, None, "neutral")]
    from decimal import Decimal

    lines = [tuple(Decimal(v) if isinstance(v, int) and i == 2 else v for i, v in enumerate(r)) for r in lines]
    got = customer_360(
        spark.createDataFrame(answers, NPS_RESPONSES), spark.createDataFrame(lines, SALES_TRANSACTIONS), spark.createDataFrame([], CUSTOMER_PROFILE)
    ).orderBy("cluster_id").collect()
    feb = date(2026, 2, 1)
    assert [tuple(r) for r in got] == [
        (5, 2, 2, Decimal("32.00"), feb, 2, "detractor"), (7, 1, 0, None, None, 0, None), (8, 1, 1, Decimal("10.00"), feb, 0, None), (9, 1, 1, Decimal("10.00"), feb, 1, None),
    ]


def test_stored_summaries_count_any_period(spark, data_root):
    rows = jobs.nps_consolidated(spark, str(data_root / "sf0.01")).select("region_id", "store_id", "date_modified", "month", "tax_id")
    summaries = daily_summaries(rows.union(rows)).persist()
    assert summaries.count() == rows.filter("tax_id IS NOT NULL").select("region_id", "store_id", "date_modified").distinct().count()
    first, last = date(2025, 1, 1), date(2026, 12, 1)
    got = {(r.region_id, r.first_month, r.last_month): r.customers_estimate for r in respondents_any_period(summaries, first, last).collect()}
    plain = [r for r in rows.filter("tax_id IS NOT NULL").select("region_id", "month", "tax_id").distinct().collect()]
    months = [date(y, m, 1) for y in (2025, 2026) for m in range(1, 13)]
    for region in {r.region_id for r in plain}:
        by_month = {m: {r.tax_id for r in plain if r.region_id == region and r.month == m} for m in months}
        for i, a in enumerate(months):
            seen = set()
            for b in months[i:]:
                seen |= by_month[b]
                estimate = got.pop((region, a, b), None)
                assert (estimate is None) == (not seen)
                assert estimate is None or abs(estimate - len(seen)) <= max(1, 0.05 * len(seen))
    assert not got
    days = (date(2026, 3, 5), date(2026, 5, 17))
    exact = rows.filter(F.col("date_modified").between(*days)).agg(F.count_distinct("tax_id")).first()[0]
    assert respondents_between(summaries, *days, keys=()).first()[0] == pytest.approx(exact, rel=0.05)


BUILD = "response_id long, store_id long, month date, reason string, spending double, refreshed_at string"


def test_builds_are_compared_answer_by_answer(spark):
    month = date(2026, 3, 1)
    before = [(i, i % 5, month, "Fila", float(i), "then") for i in range(200)] + [(7, 1, month, None, 1.0, "then"), (8, 1, month, "Preço", 1.0, "then"), (500, None, None, None, None, "then")]
    after = [(i, s, m, r, v, "now") for i, s, m, r, v, _ in before]
    after[3] = (3, 3, month, "Fila", 3.5, "now")  # a single value
    after[4] = (4, 0, month, "fila", 4.0, "now")
    after.remove((8, 1, month, "Preço", 1.0, "now"))
    after.remove((500, None, None, None, None, "now"))
    after += [(900, 2, month, None, None, "now"), after[0]]
    tables = [spark.createDataFrame(t, BUILD) for t in (before, after)]
    compare = lambda a, b: {r[0]: tuple(r)[1:] for r in changed_keys(a, b, "response_id", ["store_id", "month"], ("refreshed_at",)).collect()}
    forth = compare(*tables)
    assert forth == {
        3: ("changed", "spending"), 4: ("changed", "store_id,reason"), 8: ("changed", "store_id,reason,spending"), 500: ("removed", None), 900: ("added", None),
    }
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert compare(*tables[::-1]) == {k: (swapped[c], columns) for k, (c, columns) in forth.items()}
    assert compare(tables[0], tables[0]) == {}


def exact_points(before, after, shares):
    """Quantiles of the change of NPS from the exact distribution."""

    def nps(counts):
        n, total = sum(counts), np.zeros(2 * sum(counts) + 1)
        total[n] = 1  # distribution of promoters minus detractors
        for _ in range(n):
            total = (counts[0] * np.roll(total, 1) + counts[1] * total + counts[2] * np.roll(total, -1)) / n
        return 100 * np.arange(-n, n + 1) / n, total

    (x, p), (y, q) = nps(after), nps(before)
    change, weight = (x[:, None] - y[None, :]).ravel(), np.outer(p, q).ravel()
    order = np.argsort(change)
    return [change[order][np.searchsorted(np.cumsum(weight[order]), s)] for s in shares]


def test_intervals_match_the_exact_distribution(spark):
    months = {date(2026, 1, 1): (40, 5, 5), date(2026, 2, 1): (15, 10, 35), date(2026, 3, 1): (30, 0, 0), date(2026, 4, 1): (9, 9, 9), date(2026, 6, 1): (50, 0, 0)}
    words = ("promoter", "neutral", "detractor")
    rows, i = [], 0
    for month, counts in months.items():
        for word, n in zip(words, counts):
            for _ in range(n):
                i += 1
                rows += [(i, 3 if i % 2 else None, month, word)] * (1 + i % 2)
    table = spark.createDataFrame(rows, "response_id long, region_id long, month date, classification string")
    got = {(r.scope, r.month): r for r in nps_change_significance(table).collect()}
    assert set(got) == {("total", date(2026, 2, 1)), ("total", date(2026, 3, 1))}
    for (_, month), r in got.items():
        edges = exact_points(months[month.replace(month=month.month - 1)], months[month], (0.01, 0.05, 0.95, 0.99))
        assert edges[0] <= r.low <= edges[1] and edges[2] <= r.high <= edges[3] and r.real_change


def test_repurchase_scores_rank_buyers_first_and_ignore_the_future(spark, data_root):
    responses, lines = (read_table(spark, str(data_root / "sf0.01"), t) for t in ("nps_responses", "sales_transactions"))
    quarter, before = date(2026, 7, 1), date(2026, 4, 1)
    scores = {r.tax_id: r.score for r in repurchase_propensity(responses, lines, quarter, before).collect()}
    start = F.lit(datetime(2026, 7, 1)).cast("timestamp_ntz")
    past = repurchase_propensity(responses.filter(F.col("received_at") < start), lines.filter(F.col("order_date") < start), quarter, before)
    assert {r.tax_id: r.score for r in past.collect()} == pytest.approx(scores)

    payer = F.coalesce("customer_cpf", "customer_cnpj", "exclusive_physical.customer_cpf_ame", "exclusive_physical.employee_cpf").alias("tax")
    day = F.to_date("order_date")
    counted = lines.groupBy(payer).agg(
        F.count_distinct(F.when(day.between(date(2025, 7, 1), date(2026, 6, 30)), F.col("order_id"))).alias("orders"),
        F.bool_or(day.between(quarter, date(2026, 9, 30))).alias("again"), F.min(day).alias("first"),
    ).collect()
    known = [r for r in counted if r.tax and r.tax.strip("0") and r.first < quarter]
    assert {r.tax for r in known} == set(scores)

    def ranked(value):
        """Share of pairs of a buyer and another in which the buyer is first."""
        yes, no = (np.array([value(r) for r in known if r.again == side]) for side in (True, False))
        return (np.sign(yes[:, None] - no[None, :]).mean() + 1) / 2

    assert ranked(lambda r: scores[r.tax]) >= ranked(lambda r: r.orders) - 0.02
