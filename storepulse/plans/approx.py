"""Approximate and heavy-hitter summaries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.text import normalize_reason
from storepulse.session import shared_dir

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
# The allowed error is 5% of the count (at least 1), five standard deviations.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile sketch: the rank error is at most
# 1 / QUANTILE_ACCURACY of the values, well inside the allowed 1%.
QUANTILE_ACCURACY = 10_000


def approx_respondents_store_month(consolidated: DataFrame) -> DataFrame:
    """Approximate distinct respondents per store and month (one pass, no
    exact distinct shuffle: each task ships a fixed-size sketch)."""
    return consolidated.groupBy("store_id", "month").agg(
        F.approx_count_distinct("response_id", rsd=DISTINCT_RSD).cast("bigint").alias("respondents_estimate")
    )


def approx_ticket_quantiles(latest_class: DataFrame, spend: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of average ticket per class."""
    s = spend.filter(F.col("avg_ticket").isNotNull()).select(F.col("tax_id").alias("_t"), "avg_ticket")
    values = latest_class.join(s, latest_class["tax_id"] == s["_t"], "inner")
    q = F.percentile_approx("avg_ticket", [0.5, 0.9], QUANTILE_ACCURACY)
    return values.groupBy("classification").agg(F.count("*").cast("bigint").alias("customers"), q.alias("_q")).select(
        "classification", "customers", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


SUMMARY_SCHEMA = "reason_norm string, hits long, rows long, slack long"


def _partition_summary(error: float):
    """Per task: exact counts of its texts, keeping only those seen more
    than ``floor(error * rows)`` times, plus one row with the task's row
    count and that allowance.  A task ships at most ``1 / error`` texts."""
    import pandas as pd

    def summarize(batches):
        counts, rows = None, 0
        for batch in batches:
            rows += len(batch)
            seen = batch["reason_norm"].value_counts()
            counts = seen if counts is None else counts.add(seen, fill_value=0)
        slack = int(error * rows)
        if counts is not None:
            kept = counts[counts > slack]
            yield pd.DataFrame({
                "reason_norm": kept.index.astype(object), "hits": kept.to_numpy(dtype="int64"),
                "rows": 0, "slack": 0,
            })
        yield pd.DataFrame({"reason_norm": [None], "hits": [0], "rows": [rows], "slack": [slack]})

    return summarize


def approx_top_reasons(clean: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Reason texts given in at least ``support`` of eligible answers, found
    in one pass with counting error at most ``error`` of the answers.

    Each task summarizes its own rows (see ``_partition_summary``); summing
    the summaries gives, per text, a count ``hits`` that misses at most the
    sum of the tasks' allowances ``E <= error * T``.  ``hits + E`` therefore
    lies between the exact count and the exact count plus ``error * T``,
    every text with ``support * T`` answers is reported, and none below
    ``(support - error) * T`` is.  Only the summaries are shuffled.
    """
    items = clean.filter(F.col("reason").isNotNull()).select(normalize_reason("reason").alias("reason_norm"))
    summaries = items.mapInPandas(_partition_summary(error), SUMMARY_SCHEMA)
    merged = summaries.groupBy("reason_norm").agg(
        F.sum("hits").alias("hits"), F.sum("rows").alias("rows"), F.sum("slack").alias("slack")
    )
    # Materialized once: the totals and the report both read it.
    shared_dir(clean.sparkSession)
    merged = merged.checkpoint()
    # The NULL-text row carries the totals: one number each, read once.
    totals = merged.filter(F.col("reason_norm").isNull()).first()
    total, slack = (totals["rows"], totals["slack"]) if totals else (0, 0)
    estimate = F.col("hits") + F.lit(slack)
    return merged.filter(F.col("reason_norm").isNotNull() & (estimate >= F.lit(support * total))).select(
        "reason_norm", estimate.cast("bigint").alias("count_estimate")
    )

