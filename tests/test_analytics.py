"""Jobs without reference SQL, checked against brute-force versions,
stated error bounds or held-out accuracy."""

import random
from collections import Counter, defaultdict

import duckdb
import pytest

from storepulse import jobs


def jaccard_trigrams(a: str, b: str) -> float:
    def grams(s):
        return {s} if len(s) < 3 else {s[i:i + 3] for i in range(len(s) - 2)}

    ga, gb = grams(a), grams(b)
    return len(ga & gb) / len(ga | gb)


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def union_find_clusters(data_dir: str) -> dict[int, tuple[int, int, int]]:
    """customer_id -> (cluster_id, size, tax ids), by a plain union-find."""
    con = duckdb.connect()
    links = con.execute(f"""
        SELECT customer_id, t FROM (
          SELECT customer_id, unnest([customer_cpf, customer_cnpj, exclusive_physical.customer_cpf_ame,
                                      exclusive_physical.employee_cpf]) AS t
          FROM read_parquet('{data_dir}/sales_transactions.parquet')
          UNION ALL
          SELECT customer_id, unnest([customer_cpf, customer_cnpj]) FROM read_parquet('{data_dir}/customer_profile.parquet')
        ) WHERE customer_id IS NOT NULL""").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for account, tax in links:
        find(("a", account))
        if tax is not None and set(tax) != {"0"}:
            ra, rt = find(("a", account)), find(("t", tax))
            if ra != rt:
                parent[ra] = rt
    members, taxes = defaultdict(list), defaultdict(set)
    for node in list(parent):
        if node[0] == "a":
            members[find(node)].append(node[1])
        else:
            taxes[find(node)].add(node[1])
    out = {}
    for root, accounts in members.items():
        for a in accounts:
            out[a] = (min(accounts), len(accounts), len(taxes[root]))
    return out


def test_identity_clusters_match_union_find(spark, sf):
    got = {r.customer_id: (r.cluster_id, r.cluster_size, r.tax_ids) for r in jobs.customer_identity_clusters(spark, sf).collect()}
    assert got == union_find_clusters(sf)


def test_suggestions_match_brute_force(spark, sf):
    got = jobs.suggest_reason_mapping(spark, sf).collect()
    from storepulse.analytics.similarity import standard_labels
    from storepulse.sources.tables import read_table

    labels = sorted(r.label for r in standard_labels(read_table(spark, sf, "reason_mapping")).collect())
    for row in got:
        scores = [(jaccard_trigrams(row.reason_norm, lab), lab) for lab in labels]
        best = max(s for s, _ in scores)
        expected = min(lab for s, lab in scores if s == best)
        assert row.suggested == expected, row
        assert row.similarity == pytest.approx(best)


def test_comment_model_beats_majority_by_ten_points(spark, sf):
    predictions = {r.response_id: r.predicted_class for r in jobs.comment_class_model(spark, sf).collect()}
    truth = {}
    for r in jobs.nps_consolidated(spark, sf).select("response_id", "comment", "classification").distinct().collect():
        if r.comment is not None and r.classification in ("promoter", "neutral", "detractor") and r.response_id % 5 == 0:
            truth.setdefault(r.response_id, r.classification)
    assert set(predictions) == set(truth)
    accuracy = sum(predictions[k] == v for k, v in truth.items()) / len(truth)
    majority = Counter(truth.values()).most_common(1)[0][1] / len(truth)
    assert accuracy >= majority + 0.10


def test_approximate_distinct_counts_within_bound(spark, sf):
    est = {(r.store_id, r.month): r.respondents_estimate for r in jobs.approx_respondents_store_month(spark, sf).collect()}
    from pyspark.sql import functions as F

    exact = {
        (r.store_id, r.month): r.n
        for r in jobs.nps_consolidated(spark, sf).groupBy("store_id", "month").agg(F.count_distinct("response_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)


def test_top_reasons_sketch_bounds(spark, sf):
    from storepulse.functions.text import normalize_reason

    items = jobs.clean_store_responses(spark, sf).filter("reason IS NOT NULL").select(normalize_reason("reason").alias("r"))
    counts = Counter(r.r for r in items.collect())
    total = sum(counts.values())
    got = {r.reason_norm: r.count_estimate for r in jobs.approx_top_reasons(spark, sf).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.009 * total and counts[k] <= v <= counts[k] + 0.001 * total for k, v in got.items())


def test_ticket_quantiles_within_rank_bounds(spark, sf):
    import math

    latest = jobs.customer_latest_class(spark, sf)
    spend = jobs.customer_trailing_spend(spark, sf).filter("avg_ticket IS NOT NULL")
    values = defaultdict(list)
    for r in latest.join(spend, "tax_id").collect():
        values[r.classification].append(r.avg_ticket)

    def exact(v, q):
        v = sorted(v)
        return v[max(0, math.ceil(q * len(v)) - 1)]

    for r in jobs.approx_ticket_quantiles(spark, sf).collect():
        v = values[r.classification]
        assert r.customers == len(v)
        assert exact(v, 0.49) <= r.p50 <= exact(v, 0.51)
        assert exact(v, 0.89) <= r.p90 <= exact(v, 0.91)


def test_reason_clusters_cover_each_unmapped_text_once(spark, sf):
    clusters = jobs.reason_text_clusters(spark, sf).collect()
    texts = {r.reason_norm for r in jobs.unmapped_reasons(spark, sf).collect() if r.reason_norm != ""}
    assert sorted(r.reason_norm for r in clusters) == sorted(texts)
    by_cluster = defaultdict(list)
    for r in clusters:
        by_cluster[r.cluster_id].append(r.reason_norm)
    assert all(cid == min(members) for cid, members in by_cluster.items())


def test_forecast_weights_recent_months(spark):
    from storepulse.analytics.forecast import store_nps_forecast

    # Built rows, made up for the test: store 7 had two detractors in
    # January and two promoters in March (February empty).
    rows = spark.createDataFrame(
        [(1, 7, "2026-01-01", "detractor"), (2, 7, "2026-01-01", "detractor"),
         (3, 7, "2026-03-01", "promoter"), (4, 7, "2026-03-01", "promoter")],
        "response_id bigint, store_id bigint, month string, classification string",
    ).selectExpr("response_id", "store_id", "to_date(month) AS month", "classification")
    (r,) = store_nps_forecast(rows).collect()
    # Weights 1 (March) and 0.25 (January): (2 - 0.5) / 2.5 = 60.
    assert str(r.forecast_month) == "2026-04-01" and r.forecast_nps == 60.0 and r.history_nps == 0.0 and r.months == 2


def test_propensity_scores_every_classified_respondent(spark, sf):
    rows = jobs.detractor_propensity(spark, sf).collect()
    latest = {r.tax_id for r in jobs.customer_latest_class(spark, sf).collect()}
    assert {r.tax_id for r in rows} == latest and len(rows) == len(latest)
    assert all(0.0 <= r.detractor_probability <= 1.0 for r in rows)


def test_reason_clusters_join_near_duplicates_only(spark):
    from storepulse.analytics.similarity import reason_text_clusters

    # Made-up unmapped reason texts: two near copies and one unrelated text.
    unmapped = spark.createDataFrame(
        [("FILA GRANDE NO CAIXA", 3), ("FILA GRANDE NO CAIXA 👎", 2), ("ESTACIONAMENTO LOTADO", 1), ("", 4)],
        "reason_norm string, rows bigint",
    )
    got = {r.reason_norm: (r.cluster_id, r.cluster_size, r.cluster_rows) for r in reason_text_clusters(unmapped).collect()}
    assert got == {
        "FILA GRANDE NO CAIXA": ("FILA GRANDE NO CAIXA", 2, 5),
        "FILA GRANDE NO CAIXA 👎": ("FILA GRANDE NO CAIXA", 2, 5),
        "ESTACIONAMENTO LOTADO": ("ESTACIONAMENTO LOTADO", 1, 1),
    }


def test_components_of_a_long_chain(spark):
    from storepulse.operators.components import connected_components

    # A built chain 0-1-2-...-40 through shared links, plus a lone node.
    edges = spark.createDataFrame(
        [(i, f"t{i}") for i in range(41)] + [(i + 1, f"t{i}") for i in range(40)], "node bigint, link string"
    )
    nodes = spark.createDataFrame([(99,)], "node bigint")
    got = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    assert got == {**{i: 0 for i in range(41)}, 99: 99}


def test_forecast_backtest_on_built_history(spark):
    from storepulse.analytics.forecast import forecast_backtest

    # Made-up history of store 5: promoters in January and February, then
    # a March with one promoter and one detractor (held out).
    rows = spark.createDataFrame(
        [(1, 5, "2026-01-01", "promoter"), (2, 5, "2026-02-01", "promoter"), (3, 5, "2026-03-01", "promoter"),
         (4, 5, "2026-03-01", "detractor"), (9, None, "2026-03-01", "detractor")],
        "response_id bigint, store_id bigint, month string, classification string",
    ).selectExpr("response_id", "store_id", "to_date(month) AS month", "classification")
    (r,) = forecast_backtest(rows).collect()
    # Actual March NPS is 0; both forecasts say 100.
    assert (r.stores, r.forecast_mae, r.naive_mae) == (1, 100.0, 100.0)


@pytest.mark.parametrize("block", [2000, 5])
def test_reason_clusters_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    from storepulse.analytics import similarity
    from storepulse.analytics.similarity import reason_text_clusters

    monkeypatch.setattr(similarity, "BLOCK", block)
    # Made-up reason texts: variants of a few sentences with replaced letters.
    rng = random.Random(3)
    bases = ["".join(rng.choice("ABCDEFGHIJ ") for _ in range(30)).strip() for _ in range(12)]
    texts = sorted({"".join(rng.choice("KLMNOP") if rng.random() < 0.08 else c for c in base) for base in bases for _ in range(12)} | {"OK", "A"})
    root = {t: t for t in texts}

    def find(t):
        while root[t] != t:
            t = root[t]
        return t

    for a in texts:
        for b in texts:
            if a < b and jaccard_trigrams(a, b) >= 0.6:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    unmapped = spark.createDataFrame([(t, 1) for t in texts], "reason_norm string, rows bigint")
    assert {r.reason_norm: r.cluster_id for r in reason_text_clusters(unmapped).collect()} == {t: find(t) for t in texts}


def test_similar_texts_give_a_row_each_and_not_one_for_each_pair():
    import pandas as pd

    from storepulse.analytics.similarity import _linked_texts

    # Made-up reason texts: 400 with one wording and different numbers.
    texts = [f"A FILA DO CAIXA ESTAVA MUITO GRANDE HOJE {i}" for i in range(400)]
    links = _linked_texts(pd.DataFrame({"low": 0, "high": 0, "block": 0, "reason_norm": [*texts, "OK"]}))
    assert sorted(links["node"]) == sorted(texts) and set(links["link"]) == {min(texts)}
