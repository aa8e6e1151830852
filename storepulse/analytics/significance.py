"""Which month-over-month changes of NPS are more than chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.config import CLASSES

DRAWS = 20_000
RESULT = "scope string, region_id long, month date, nps_before double, nps double, low double, high double, real_change boolean"


def _resampled(counts: pd.DataFrame, rng: np.random.Generator) -> np.ndarray:
    """NPS of months whose answers are drawn anew with replacement.  Only the
    number of answers per class matters, so a month of any size is drawn in
    one step."""
    n = counts.to_numpy()
    drawn = np.stack([rng.multinomial(row.sum(), row / row.sum(), DRAWS) for row in n])
    return 100 * (drawn[:, :, 0] - drawn[:, :, 2]) / n.sum(1)[:, None]


def _intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        if rows.empty:
            continue
        rng = np.random.default_rng(20_000)
        before, now = ([f"{side}_{c}" for c in CLASSES] for side in ("before", "now"))
        change = _resampled(rows[now], rng) - _resampled(rows[before], rng)
        low, high = np.quantile(change, (0.025, 0.975), axis=1, method="inverted_cdf")
        nps = lambda c: 100 * (rows[c[0]] - rows[c[2]]) / rows[c].sum(axis=1)
        out = rows[["scope", "region_id", "month"]].assign(nps_before=nps(before), nps=nps(now), low=low, high=high)
        yield out.assign(real_change=(out["low"] > 0) | (out["high"] < 0))


def nps_change_significance(consolidated: DataFrame, least_answers: int = 30) -> DataFrame:
    """NPS of each month beside the month before, in total and per region,
    with the 95% interval of the change when answers are drawn anew.

    Months with fewer than ``least_answers`` answers, in either of the two,
    are left out.  Spark counts the answers; what is simulated is one row per
    scope and month.  The draws are seeded, so reruns agree.
    """
    scopes = F.array(
        F.struct(F.lit("total").alias("scope"), F.lit(None).cast("long").alias("region_id")),
        F.struct(F.lit("region").alias("scope"), F.col("region_id")),
    )
    answers = consolidated.filter(F.col("classification").isin(*CLASSES)).select("month", "response_id", "classification", F.explode(scopes).alias("_s"))
    answers = answers.select("_s.*", "month", "response_id", "classification").filter("scope = 'total' OR region_id IS NOT NULL").distinct()
    counts = answers.groupBy("scope", "region_id", "month").agg(*[F.count_if(F.col("classification") == c).alias(f"now_{c}") for c in CLASSES])
    counts = counts.filter(sum(F.col(f"now_{c}") for c in CLASSES) >= least_answers)
    earlier = counts.select(
        F.col("scope").alias("_scope"), F.col("region_id").alias("_region"), F.add_months("month", 1).alias("_next"), *[F.col(f"now_{c}").alias(f"before_{c}") for c in CLASSES]
    )
    pairs = counts.join(earlier, (F.col("scope") == F.col("_scope")) & F.col("region_id").eqNullSafe(F.col("_region")) & (F.col("month") == F.col("_next")))
    return pairs.drop("_scope", "_region", "_next").mapInPandas(_intervals, RESULT)
