"""Business rules pinned with small rows built here (all made up for the
tests), including odd ones: NULLs, odd spellings, boundary dates."""

from datetime import date, datetime

import pytest

from storepulse.config import NpsConfig
from storepulse.functions.keys import parse_store_id
from storepulse.functions.text import normalize_reason, normalize_reason_no_punct, sentence_case
from storepulse.plans.customers import current_profiles
from storepulse.plans.reasons import map_response_reasons
from storepulse.plans.responses import clean_store_responses
from storepulse.sources.schemas import CUSTOMER_PROFILE, NPS_RESPONSES, REASON_MAPPING

BASE = dict(
    id=1, external_id=100, journey="physical_store", store_ref="1620", customer_ref=12345678901, reason="Fila",
    classification="detractor", comment=None, score=3, survey_answered_at=datetime(2025, 3, 2, 10), order_created_at=datetime(2025, 3, 1, 9),
    received_at=datetime(2025, 3, 2, 11),
)


def answers(spark, *changes):
    rows = [tuple({**BASE, **c}[f] for f in NPS_RESPONSES.fieldNames()) for c in changes]
    return spark.createDataFrame(rows, NPS_RESPONSES)


def clean(spark, *changes, config=NpsConfig()):
    return clean_store_responses(answers(spark, *changes), config).orderBy("response_id").collect()


def test_late_reanswer_displaces_on_time_answer_and_is_dropped(spark):
    on_time = dict(id=1, survey_answered_at=datetime(2026, 7, 20), order_created_at=datetime(2026, 7, 10))
    late = dict(id=2, survey_answered_at=datetime(2026, 8, 20), order_created_at=datetime(2026, 7, 10))
    assert clean(spark, on_time, late) == []


def test_cutover_switches_date_axis_and_starts_the_cutoff(spark):
    before = dict(id=1, external_id=1, survey_answered_at=datetime(2026, 6, 18, 23), order_created_at=datetime(2026, 4, 1))
    on_cutover = dict(id=2, external_id=2, survey_answered_at=datetime(2026, 6, 19), order_created_at=datetime(2026, 6, 1))
    too_late = dict(id=3, external_id=3, survey_answered_at=datetime(2026, 6, 19), order_created_at=datetime(2026, 5, 1))
    rows = clean(spark, before, on_cutover, too_late)
    assert [(r.response_id, r.ref_date) for r in rows] == [(1, date(2026, 6, 18)), (2, date(2026, 6, 1))]


def test_cutoff_is_month_start_plus_37_days_or_literal_day_7(spark):
    edge = dict(id=1, external_id=1, survey_answered_at=datetime(2026, 8, 7, 23), order_created_at=datetime(2026, 7, 15))
    past = dict(id=2, external_id=2, survey_answered_at=datetime(2026, 8, 8), order_created_at=datetime(2026, 7, 15))
    assert [r.response_id for r in clean(spark, edge, past)] == [1]
    # After a 30-day month the coded rule allows one day more than the literal one.
    june = dict(id=3, external_id=3, survey_answered_at=datetime(2026, 7, 8), order_created_at=datetime(2026, 6, 20))
    assert [r.response_id for r in clean(spark, june)] == [3]
    assert clean(spark, june, config=NpsConfig(cutoff_rule="day_7")) == []


def test_null_answer_time_drops_and_ties_go_to_larger_id(spark):
    missing = dict(id=1, external_id=1, survey_answered_at=None)
    tie_a = dict(id=5, external_id=2)
    tie_b = dict(id=6, external_id=2)
    assert [r.response_id for r in clean(spark, missing, tie_a, tie_b)] == [6]


def test_null_order_numbers_share_one_group_per_reason(spark):
    a = dict(id=1, external_id=None, survey_answered_at=datetime(2025, 3, 2))
    b = dict(id=2, external_id=None, survey_answered_at=datetime(2025, 3, 3))
    c = dict(id=3, external_id=None, reason=None)
    d = dict(id=4, external_id=None, reason="no_reason", survey_answered_at=datetime(2025, 3, 1))
    assert [r.response_id for r in clean(spark, a, b, c, d)] == [2, 3]


@pytest.mark.parametrize(
    "ref, expected",
    [("1620", 1620), ("L1620 - LOJA", 1620), ("L1620+-+LOJA+X", 1620), (" 1620", 1620), ("\t01620", 1620),
     ("l1620", None), ("L 1620", None), ("LOJA 1620", None), ("", None), ("12345678901234567890", None), (None, None)],
)
def test_store_code_parsing(spark, ref, expected):
    (row,) = spark.createDataFrame([(ref,)], "r string").select(parse_store_id("r").alias("s")).collect()
    assert row.s == expected


def test_placeholders_and_journeys_are_filtered(spark):
    rows = clean(
        spark,
        dict(id=1, external_id=1, store_ref=" Delivery "),
        dict(id=2, external_id=2, store_ref="market_research"),
        dict(id=3, external_id=3, journey="Physical_Store"),
        dict(id=4, external_id=4, journey="loja_fisica_v2"),
        dict(id=5, external_id=5, journey="transactional_store_purchase", store_ref="L 77"),
        dict(id=6, external_id=6, classification=None),
    )
    assert [(r.response_id, r.store_id) for r in rows] == [(5, None)]


def test_tax_id_padding_cuts_company_ids_and_classes_are_case_sensitive(spark):
    rows = clean(
        spark,
        dict(id=1, external_id=1, customer_ref=12345678901234, classification="Promoter"),
        dict(id=2, external_id=2, customer_ref=42, classification="promoter"),
    )
    assert [(r.customer_tax_id, r.promoters, r.detractors) for r in rows] == [("12345678901", 0, 0), ("00000000042", 1, 0)]


@pytest.mark.parametrize(
    "raw, norm, no_punct, sentence",
    [("  fila​  grande\t", "FILA GRANDE", "FILA GRANDE", "  fila​  grande\t"),
     ("Preço / qualidade (custo)", "PREÇO / QUALIDADE (CUSTO)", "PREÇO  QUALIDADE CUSTO", "Preço / qualidade (custo)"),
     ("ÓTIMO 👍️", "ÓTIMO 👍", "ÓTIMO 👍", "Ótimo 👍️"), ("", "", "", "")],
)
def test_normalization(spark, raw, norm, no_punct, sentence):
    (row,) = spark.createDataFrame([(raw,)], "r string").select(
        normalize_reason("r").alias("n"), normalize_reason_no_punct("r").alias("p"), sentence_case("r").alias("s")
    ).collect()
    assert (row.n, row.p, row.s) == (norm, no_punct, sentence)


def sheet(spark, rows):
    return spark.createDataFrame(rows, REASON_MAPPING)


def test_reason_tiers_fallbacks_and_fan_out(spark):
    mapping = sheet(spark, [
        ("Physical Store", "Fila grande", "Tempo de espera", "Detractor", "0-6", "Operação"),
        ("Physical Store", "Fila grande", "TEMPO DE ESPERA", "detractor", "0-6", "Operação"),
        ("Physical Store", "Preço/ qualidade", "Preço", "DETRACTOR", None, "Comercial"),
        ("Physical Store", "Mix", None, "detractor", "0-6", "Comercial"),
        ("Physical Store", "Sujeira", "Limpeza", "detractor", "0-6", "Infra"),
        ("Physical Store", "Loja suja", "Limpeza", "detractor", "0-6", "Infraestrutura"),
        ("Online", "Entrega", "Prazo", "detractor", "0-6", "Logística"),
        ("Physical Store", "Fila grande", "Espera", "promoter", "9-10", "Operação"),
    ])
    responses = answers(
        spark,
        dict(id=1, external_id=1, reason="FILA  GRANDE​"),
        dict(id=2, external_id=2, reason="Preço qualidade"),
        dict(id=3, external_id=3, reason="limpeza"),
        dict(id=4, external_id=4, reason="Mix"),
        dict(id=5, external_id=5, reason=None),
        dict(id=6, external_id=6, reason=""),
        dict(id=7, external_id=7, reason="entrega"),
        dict(id=8, external_id=8, reason="fila grande", classification="neutral"),
    )
    rows = map_response_reasons(clean_store_responses(responses), mapping).orderBy("response_id", "reason_group").collect()
    got = [(r.response_id, r.reason, r.reason_score_band, r.reason_group, r.match_tier) for r in rows]
    assert got == [
        (1, "Tempo de espera", "0-6", "Operação", 1),
        (2, "Preço", "0-6", "Comercial", 2),
        (3, "Limpeza", "0-6", "Infra", 3),
        (3, "Limpeza", "0-6", "Infraestrutura", 3),
        (4, "Mix", "0-6", "Comercial", 1),
        (5, "No response", "0-6", None, None),
        (6, "", "0-6", None, None),
        (7, "Entrega", "0-6", None, None),
        (8, "Fila grande", "7-8", None, None),
    ]


def test_profiles_without_personal_id_compete_and_null_brand_drops(spark):
    rows = [
        ("A", 1, None, "11111111000111", "F", date(1990, 1, 1), datetime(2025, 1, 1), datetime(2020, 1, 1)),
        ("A", 2, None, "22222222000122", "M", date(1980, 1, 1), datetime(2025, 6, 1), datetime(2020, 1, 1)),
        (None, 3, "00000000003", None, "F", date(1970, 1, 1), datetime(2025, 6, 1), datetime(2020, 1, 1)),
        ("B", 3, "00000000003", None, "F", date(1970, 1, 1), datetime(2025, 5, 1), datetime(2020, 1, 1)),
        ("B", 4, "00000000004", None, "NI", None, None, datetime(2024, 1, 1)),
        ("B", 5, "00000000005", None, "f", date(2001, 12, 31), datetime(2025, 2, 1), None),
        ("B", 5, "00000000005", None, "f", date(2001, 12, 31), datetime(2025, 2, 1), None),
    ]
    got = current_profiles(spark.createDataFrame(rows, CUSTOMER_PROFILE)).orderBy("customer_id").collect()
    # Customer 2 wins the group without personal id; customer 3's latest
    # record has no brand and drops; customer 4 has no modification time.
    assert [(r.tax_id, r.customer_id) for r in got] == [("22222222000122", 2), ("00000000005", 5)]


def test_age_counts_calendar_years(spark):
    from storepulse.plans.consolidated import profile_lookup

    rows = [("B", 5, "00000000005", None, "F", date(2000, 12, 31), datetime(2025, 2, 1), None),
            ("B", 6, "00000000006", None, "M", date(2030, 1, 1), datetime(2025, 2, 1), None)]
    got = profile_lookup(spark.createDataFrame(rows, CUSTOMER_PROFILE)).orderBy("_p_tax_id").collect()
    assert [r._age for r in got] == [26, -4]


def test_row_level_score_bands(spark):
    from storepulse.functions.scoring import nps_band, nps_band_order, nps_ratio, round_score

    df = spark.createDataFrame([(1, 0, 0), (0, 0, 1), (0, 1, 0), (0, 0, 0), (23, 0, 17)], "p long, n long, d long")
    ratio = nps_ratio("p", "n", "d")
    got = df.select(round_score(ratio).alias("s"), nps_band(ratio, "Excellence").alias("b"), nps_band_order(ratio).alias("o")).collect()
    assert [(r.s, r.b, r.o) for r in got] == [
        (100.0, "Excellence", 3), (-100.0, "Critical", 1), (0.0, "Quality", 2), (None, "Excellence", 3), (15.0, "Quality", 2)
    ]


@pytest.mark.parametrize(
    "bad",
    [dict(cutoff_rule="day_8"), dict(calendar_start=date(2027, 1, 1)), dict(trailing_months=-1), dict(journey_patterns=())],
)
def test_config_rejects_inconsistent_parameters(bad):
    with pytest.raises(ValueError):
        NpsConfig(**bad)


def test_config_dates():
    config = NpsConfig()
    assert config.as_of == date(2026, 10, 15)
    assert config.trailing_start == date(2025, 10, 15)
    assert str(config.refreshed_at) == "2026-10-15 12:00:00+00:00"
    # Month-end clamping of the trailing window.
    from datetime import timezone

    assert NpsConfig(now=datetime(2026, 3, 31, 15, tzinfo=timezone.utc), trailing_months=1).trailing_start == date(2026, 2, 28)
