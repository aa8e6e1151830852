"""Respondent weights (all rows are made up for the tests)."""

from collections import Counter

import pytest

from storepulse import jobs
from storepulse.analytics.weights import GROUPS, raked
from storepulse.config import DEFAULT
from storepulse.functions.scoring import frequency_band
from storepulse.plans.customers import current_profiles, customer_activity
from storepulse.sources.tables import read_sources


def test_groups_reach_their_share_by_one_factor_each():
    respondents = {("F", "a", "1x"): 6, ("F", "b", "1x"): 2, (None, "a", "1x"): 1, (None, "b", "1x"): 3}
    customers = {("F", "a", "1x"): 100, ("F", "b", "1x"): 300, (None, "a", "1x"): 250, (None, "b", "1x"): 150, ("F", "c", "1x"): 999}
    w = raked(respondents, customers)
    share = lambda k, level: sum(n * w[c] for c, n in respondents.items() if c[k] == level)
    assert [share(0, "F"), share(0, None), share(1, "a"), share(1, "b")] == pytest.approx([6, 6, 12 * 350 / 800, 12 * 450 / 800])
    assert w["F", "a", "1x"] * w[None, "b", "1x"] == pytest.approx(w["F", "b", "1x"] * w[None, "a", "1x"])
    assert raked({}, customers) == {}


def test_respondents_stand_for_all_buyers(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    got = jobs.respondent_weights(spark, data_dir).collect()
    assert got and len({r.tax_id for r in got}) == len(got) and all(r.weight > 0 for r in got)
    sources = read_sources(spark, data_dir)
    buyers = customer_activity(sources.transactions, DEFAULT).filter("order_count > 0").withColumn("band", frequency_band("order_count"))
    known = Counter(r.band for r in buyers.join(current_profiles(sources.profiles).select("tax_id").distinct(), "tax_id").collect())
    sums = Counter()
    for r in got:
        for g in GROUPS:
            sums[g, r[g]] += r.weight
    assert sum(v for (g, _), v in sums.items() if g == "gender") == pytest.approx(len(got))
    reached = {b: n for b, n in known.items() if ("frequency_band", b) in sums}
    for band, n in reached.items():
        assert sums["frequency_band", band] / len(got) == pytest.approx(n / sum(reached.values()), abs=0.02)
