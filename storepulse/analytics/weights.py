"""Weights that make respondents stand for all buying customers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.config import DEFAULT, NpsConfig
from storepulse.functions.scoring import age_band, frequency_band
from storepulse.operators.joins import small_side
from storepulse.plans.customers import current_profiles, customer_activity
from storepulse.session import stored

GROUPS = ("gender", "age_band", "frequency_band")
Cell = tuple[str | None, ...]


def raked(respondents: dict[Cell, int], customers: dict[Cell, int], rounds: int = 10_000) -> dict[Cell, float]:
    """A weight for each combination of groups that respondents are in: a
    product of one factor per group, found by fitting one kind of group after
    the other until every group's weights add up to its share of customers.
    Customers in a group without respondents are left out."""
    if not respondents:
        return {}
    kinds = range(len(GROUPS))
    present = [{cell[k] for cell in respondents} for k in kinds]
    wanted: list[dict] = [defaultdict(float) for _ in kinds]
    reached = {cell: n for cell, n in customers.items() if all(cell[k] in present[k] for k in kinds)}
    scale = sum(respondents.values()) / max(1, sum(reached.values()))
    for cell, n in reached.items():
        for k in kinds:
            wanted[k][cell[k]] += n * scale
    weight = dict.fromkeys(respondents, 1.0)
    for _ in range(rounds):
        worst = 0.0
        for k in kinds:
            sums: dict = defaultdict(float)
            for cell, n in respondents.items():
                sums[cell[k]] += n * weight[cell]
            factor = {level: wanted[k][level] / total for level, total in sums.items()}
            weight = {cell: w * factor[cell[k]] for cell, w in weight.items()}
            worst = max(worst, *(abs(f - 1) for f in factor.values()))
        if worst < 1e-12:
            break
    return weight


def respondent_weights(latest_class: DataFrame, profiles: DataFrame, transactions: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """One row per respondent with an order in the trailing months, and the
    weight with which it counts among all such customers.

    Spark counts customers and respondents per combination of gender, age
    band and purchase frequency; only these few counts reach the driver,
    where the weights are fitted.  Of several profiles of a customer, the
    first gender by alphabet and the earliest birth date count.
    """
    people = current_profiles(profiles).groupBy("tax_id").agg(
        F.min(F.upper("customer_gender")).alias("gender"), F.min("customer_birth_date").alias("_born")
    )
    activity = customer_activity(transactions, config).filter("order_count > 0").select(F.col("tax_id").alias("_buyer"), "order_count")
    answered = latest_class.select(F.col("tax_id").alias("_respondent"), "classification")
    customers = stored(
        people.join(activity, F.col("tax_id") == F.col("_buyer")).join(answered, F.col("tax_id") == F.col("_respondent"), "left").select(
            "tax_id", "classification", "gender",
            age_band(F.lit(config.as_of.year) - F.year("_born")).alias("age_band"),
            frequency_band("order_count").alias("frequency_band"),
        ),
        "weighted-customers",
    )
    counts = customers.groupBy(*GROUPS).agg(F.count("*").alias("customers"), F.count("classification").alias("respondents")).collect()
    cell = lambda r: tuple(r[g] for g in GROUPS)
    weights = raked({cell(r): r.respondents for r in counts if r.respondents}, {cell(r): r.customers for r in counts})
    table = customers.sparkSession.createDataFrame([(*c, w) for c, w in weights.items()], "_gender string, _age string, _frequency string, weight double")
    same = F.col("gender").eqNullSafe(F.col("_gender")) & (F.col("age_band") == F.col("_age")) & (F.col("frequency_band") == F.col("_frequency"))
    respondents = customers.filter("classification IS NOT NULL")
    return respondents.join(small_side(table, config.broadcast_max_rows), same).select("tax_id", "classification", *GROUPS, "weight")
