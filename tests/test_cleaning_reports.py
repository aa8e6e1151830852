"""Audits of the cleaning rules and the frequency report, on small rows made
up for the tests."""

from datetime import date, datetime

from storepulse.plans.audits import audit_cutoff_rules, audit_response_duplicates
from storepulse.plans.frequency import purchase_frequency
from test_rules import answers, clean

JULY = dict(order_created_at=datetime(2026, 7, 10))


def test_cutoff_rules_differ_after_a_month_of_30_days(spark):
    june = dict(order_created_at=datetime(2026, 6, 20))
    rows = answers(
        spark,
        dict(id=1, external_id=1, survey_answered_at=datetime(2026, 7, 7, 23), **june),  # on time by both rules
        dict(id=2, external_id=2, survey_answered_at=datetime(2026, 7, 8, 1), **june),  # by the 37 days only
        dict(id=3, external_id=3, survey_answered_at=datetime(2026, 7, 9), **june),
        dict(id=4, external_id=4, survey_answered_at=datetime(2026, 8, 7), **JULY),
        dict(id=5, external_id=5, survey_answered_at=datetime(2026, 8, 8), **JULY),
        dict(id=6, external_id=6, survey_answered_at=datetime(2026, 6, 18), **june),  # before the rule began
        dict(id=7, external_id=7, survey_answered_at=datetime(2026, 7, 1), order_created_at=None),
        dict(id=8, external_id=1, survey_answered_at=datetime(2026, 7, 6), **june),  # displaced by the first
    )
    got = {r.month: tuple(r)[1:] for r in audit_cutoff_rules(rows).collect()}
    assert got == {date(2026, 6, 1): (3, 2, 1), date(2026, 7, 1): (2, 1, 1), None: (1, 0, 0)}


def test_copies_and_displaced_answers_count_in_their_month(spark):
    march, april = datetime(2025, 3, 5), datetime(2025, 4, 5)
    rows = answers(
        spark,
        dict(id=1, survey_answered_at=march), dict(id=1, survey_answered_at=march),  # an exact copy
        dict(id=2, survey_answered_at=april),  # displaces the first
        dict(id=3, external_id=7, survey_answered_at=april, store_ref="delivery"),
        dict(id=4, external_id=8, survey_answered_at=None),
    )
    got = {r.month: tuple(r)[1:] for r in audit_response_duplicates(rows).collect()}
    assert got == {date(2025, 3, 1): (2, 1, 1, 0, 1), date(2025, 4, 1): (2, 2, 1, 1, 0), None: (1, 1, 1, 1, 0)}


def test_every_clean_column_of_one_answer(spark):
    (row,) = clean(spark, dict(
        id=9, external_id=321, store_ref="L77+CENTRO", customer_ref=5, comment="ok", score=10, classification="promoter",
        survey_answered_at=datetime(2026, 8, 7, 23, 59), order_created_at=datetime(2026, 7, 31, 22),
    ))
    assert row.asDict() == dict(
        response_id=9, ref_date=date(2026, 7, 31), order_date_raw=date(2026, 7, 31), order_code="321", reason="Fila", classification="promoter",
        comment="ok", score=10, store_id=77, customer_tax_id="00000000005", detractors=0, neutrals=0, promoters=1,
    )


def test_odd_answers_are_cleaned_by_the_same_rules(spark):
    rows = clean(
        spark,
        dict(id=1, external_id=1, store_ref=" Physical　"),  # a placeholder between wide spaces
        dict(id=2, external_id=2, customer_ref=None),
        dict(id=3, external_id=3, survey_answered_at=datetime(2026, 7, 1), order_created_at=None),  # no order date to judge by
        dict(id=4, external_id=4, order_created_at=None),
        dict(id=5, external_id=5), dict(id=5, external_id=5),  # an exact copy
        dict(id=6, external_id=6, reason="Fila"), dict(id=7, external_id=6, reason="fila"),  # reasons differ by case
        dict(id=8, external_id=8), dict(id=9, external_id=8, survey_answered_at=None),  # no answer time comes last
    )
    assert [(r.response_id, r.customer_tax_id is None) for r in rows] == [(2, True), (4, False), (5, False), (6, False), (7, False), (8, False)]


def test_frequency_bands_shares_and_totals(spark):
    counts = [0, 1, 1, 2, 3, 4, 6, 7]
    rows = [(f"t{i}", "promoter", n) for i, n in enumerate(counts)] + [("x", "neutral", 5)]
    got = purchase_frequency(spark.createDataFrame(rows, "tax_id string, classification string, order_count bigint")).collect()
    assert [tuple(r) for r in got] == [
        ("neutral", "4-6x", 1, 1, 100.0),
        *[("promoter", band, 2, 8, 25.0) for band in ("1x", "2-3x", "4-6x", "7x or more")],
    ]


def test_frequency_shares_round_half_up(spark):
    rows = [(f"t{i}", "detractor", 1 if i else 3) for i in range(16)]  # 1 of 16 is 6.25%
    got = purchase_frequency(spark.createDataFrame(rows, "tax_id string, classification string, order_count bigint")).collect()
    assert [(r.frequency_band, r.customer_pct) for r in got] == [("1x", 93.8), ("2-3x", 6.3)]
