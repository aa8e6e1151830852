"""What raises or lowers the odds of a detractor, all else being equal."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.config import CLASSES
from storepulse.operators.joins import left_join_spreading_nulls
from storepulse.session import stored

TRAITS = ("region_id", "store_type", "customer_gender", "age_band")
RESULT = "factor string, level string, answers bigint, odds_ratio double"
# More levels than regions, store types and departments can ever have.
MOST_LEVELS = 1 << 24


def _trait(factor: str, level: Column) -> Column:
    """``factor=level``, or ``factor`` alone for a missing level."""
    return F.concat(F.lit(factor), F.coalesce(F.concat(F.lit("="), level.cast("string")), F.lit("")))


def detractor_drivers(consolidated: DataFrame, transactions: DataFrame) -> DataFrame:
    """Odds ratio of each region, store type, gender, age band and bought
    department, from one logistic regression over all answers.

    Each answer has one trait per factor, a missing value being one too, and
    one per department of its order.  Half of each squared coefficient is
    added to the negative log-likelihood, so rare traits stay near 1.  Equal
    answers are merged into weighted examples before the fit.  No rows if all
    or none of the answers are detractors.
    """
    spark = consolidated.sparkSession
    answers = consolidated.filter(F.col("classification").isin(*CLASSES)).select("response_id", *TRAITS, "order_id", "classification").distinct()
    bought = (
        transactions.filter("order_id IS NOT NULL AND department IS NOT NULL")
        .groupBy(F.col("order_id").alias("_order")).agg(F.collect_set(_trait("department", F.col("department"))).alias("_bought"))
    )
    known = left_join_spreading_nulls(answers, bought, "order_id", "_order", ["response_id"])
    traits = F.array_sort(F.concat(F.array(*[_trait(c, F.col(c)) for c in TRAITS]), F.coalesce("_bought", F.array().cast("array<string>"))))
    label = (F.col("classification") == "detractor").cast("double")
    examples = stored(known.groupBy(traits.alias("traits"), label.alias("label")).agg(F.count("*").cast("double").alias("weight")), "driver-examples")
    total, labels = examples.agg(F.sum("weight"), F.count_distinct("label")).first()
    if labels < 2:
        return spark.createDataFrame([], RESULT)

    levels = CountVectorizer(inputCol="traits", outputCol="features", binary=True, vocabSize=MOST_LEVELS).fit(examples)
    # Spark divides the likelihood by the weights' sum, so the penalty is divided too.
    regression = LogisticRegression(weightCol="weight", regParam=1.0 / total, standardization=False, maxIter=1000, tol=1e-12)
    effects = regression.fit(levels.transform(examples)).coefficients.toArray().tolist()
    odds = spark.createDataFrame(list(zip(levels.vocabulary, effects)), "trait string, effect double")
    counts = examples.select(F.explode("traits").alias("trait"), "weight").groupBy("trait").agg(F.sum("weight").cast("bigint").alias("answers"))
    factor = F.substring_index("trait", "=", 1)
    level = F.when(F.col("trait").contains("="), F.expr("substring(trait, instr(trait, '=') + 1)"))
    return counts.join(odds, "trait").select(factor.alias("factor"), level.alias("level"), "answers", F.exp("effect").alias("odds_ratio"))
