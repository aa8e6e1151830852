"""NPS as it stood each Monday, and what drives detractors (all rows are made
up for the tests)."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.analytics.drivers import detractor_drivers
from storepulse.plans.responses import clean_store_responses
from storepulse.sources.tables import read_table
from test_rules import answers


def test_odds_ratios_are_at_the_minimum(spark):
    rng = np.random.default_rng(3)
    rows, lines = [], []
    for i in range(400):
        region, kind, bought = int(rng.integers(3)), ["Rua", None, "a=b"][rng.integers(3)], [d for d in ("food", "toys") if rng.random() < 0.5]
        bad = rng.random() < (0.7 if "toys" in bought else 0.3)
        rows.append((i, region or None, kind, "F", "18-24", str(i), "detractor" if bad else "neutral"))
        lines += [(str(i), d) for d in bought * 2] + [(str(i), None)]
    columns = "response_id long, region_id long, store_type string, customer_gender string, age_band string, order_id string, classification string"
    table = spark.createDataFrame([*rows, rows[0], (999, 1, None, None, None, None, "Detractor")], columns)
    bought = spark.createDataFrame(lines, "order_id string, department string")
    got = {(r.factor, r.level): r for r in detractor_drivers(table, bought).collect()}
    has = lambda row, trait: (trait[1] in {d for o, d in lines if o == row[5]}) if trait[0] == "department" else (
        (None if (v := row[columns.split(", ").index(next(c for c in columns.split(", ") if c.startswith(trait[0])))]) is None else str(v)) == trait[1])
    traits = list(got)
    x = np.array([[has(r, t) for t in traits] for r in rows], float)
    y = np.array([r[6] == "detractor" for r in rows], float)
    assert [got[t].answers for t in traits] == x.sum(0).tolist()
    assert {("region_id", None), ("store_type", "a=b"), ("department", "toys")} <= set(traits) and len(traits) == 10
    # Newton's method on the same sum.
    full, w = np.hstack([x, np.ones((len(x), 1))]), np.zeros(len(traits) + 1)
    penalty = np.diag([1.0] * len(traits) + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-full @ w))
        w -= np.linalg.solve(full.T @ (full * (p * (1 - p))[:, None]) + penalty, full.T @ (p - y) + penalty @ w)
    assert [math.log(got[t].odds_ratio) for t in traits] == pytest.approx(w[:-1].tolist(), abs=1e-4)
    assert detractor_drivers(table.filter("classification = 'neutral'"), bought).collect() == []
