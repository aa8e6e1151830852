"""A hand-worked example through the whole consolidated build (all rows are
made up for the test): fan-out of repeated store ids, an order with two
times, a respondent with two current profiles, spend, and collapsing of
identical rows."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from storepulse.config import NpsConfig
from storepulse.plans.consolidated import consolidate
from storepulse.plans.frequency import customer_latest_class, orders_per_customer, purchase_frequency
from storepulse.sources.schemas import CUSTOMER_PROFILE, DIM_STORE, NPS_RESPONSES, REASON_MAPPING, SALES_TRANSACTIONS
from storepulse.sources.tables import Sources


def build(spark):
    answered, ordered, received = datetime(2025, 5, 10, 12), datetime(2025, 5, 9, 18), datetime(2025, 5, 10, 13)
    responses = spark.createDataFrame([
        # Answer 1: two reason rows, one spelled twice (collapses), store 10 listed twice.
        (1, 500, "physical_store", "L10 - CENTRO", 12345678901, "Fila grande", "detractor", "demorou", 3, answered, ordered, received),
        (1, 500, "physical_store", "L10 - CENTRO", 12345678901, "FILA  GRANDE", "detractor", "demorou", 3, answered, ordered, received),
        # Answer 2: unknown store, no profile, order missing.
        (2, 501, "transactional_store_purchase", "999", 222, None, "promoter", None, 10, answered, ordered, received),
        # Answer 3: capitalized class keeps zero counters.
        (3, 502, "physical_store", "20", 333, "Outro: nada", "Promoter", None, 9, answered, ordered, received),
    ], NPS_RESPONSES)
    mapping = spark.createDataFrame([
        ("Physical Store", "Fila grande", "Tempo de espera", "Detractor", "0-6", "Operação"),
    ], REASON_MAPPING)
    stores = spark.createDataFrame([
        (10, "Centro", "Rua", 1, "D1", "SP"), (10, "Centro Novo", "Shopping", 1, "D1", "SP"), (20, "Norte", "Express", 2, "D2", "RJ"),
    ], DIM_STORE)
    lines = spark.createDataFrame([
        ("500", datetime(2025, 5, 9, 18), Decimal("30.00"), 7, "12345678901", None, None, "x", "pix"),
        ("500", datetime(2025, 5, 9, 19), Decimal("10.00"), 7, "12345678901", None, None, "x", "pix"),
        ("600", datetime(2026, 1, 5, 10), Decimal("60.00"), 7, "12345678901", None, None, "x", "pix"),
        ("601", datetime(2026, 2, 5, 10), Decimal("40.00"), 7, "12345678901", None, None, "x", "pix"),
    ], SALES_TRANSACTIONS)
    profiles = spark.createDataFrame([
        ("A", 7, "12345678901", None, "F", date(1990, 3, 1), datetime(2025, 1, 1), datetime(2020, 1, 1)),
        ("B", 8, "12345678901", None, "M", date(1990, 3, 1), datetime(2025, 1, 1), datetime(2020, 1, 1)),
    ], CUSTOMER_PROFILE)
    return Sources(responses=responses, transactions=lines, profiles=profiles, stores=stores, mapping=mapping)


def test_worked_example(spark):
    rows = consolidate(build(spark), NpsConfig()).collect()
    got = Counter(
        (r.response_id, r.store_name, r.reason, r.reason_group, r.tax_id, r.customer_gender, r.age, r.age_band,
         str(r.order_datetime_raw) if r.order_datetime_raw else None, r.detractors, r.promoters, r.store_nps, r.nps_band,
         r.spending, r.avg_ticket)
        for r in rows
    )
    # Profiles: customer_cpf is shared, so only the latest-by-id record
    # (account 8, brand B) survives the per-person pick.
    spend, ticket = Decimal("100.00"), 50.0
    expected = []
    for name in ("Centro", "Centro Novo"):
        for when in ("2025-05-09 18:00:00", "2025-05-09 19:00:00"):
            expected.append((1, name, "Tempo de espera", "Operação", "12345678901", "M", "36", "35-44", when, 1, 0, -100.0, "Critical", spend, ticket))
    expected.append((2, None, "No response", None, None, None, None, "N/A", None, 0, 1, 100.0, "Excellence", None, None))
    expected.append((3, "Norte", "Outro: nada", None, None, None, None, "N/A", None, 0, 0, None, "Excellence", None, None))
    assert got == Counter(expected)


def test_worked_example_frequency(spark):
    cons = consolidate(build(spark), NpsConfig())
    orders = orders_per_customer(customer_latest_class(cons), build(spark).transactions, NpsConfig())
    assert [(r.tax_id, r.classification, r.order_count) for r in orders.collect()] == [("12345678901", "detractor", 2)]
    freq = purchase_frequency(orders).collect()
    assert [(r.classification, r.frequency_band, r.customer_count, r.customer_pct) for r in freq] == [("detractor", "2-3x", 1, 100.0)]
