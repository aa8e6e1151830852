"""Models trained with Spark MLlib on the consolidated table."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.config import CLASSES
from storepulse.session import shared_dir

# Answers whose id is a multiple of this are held out from training.
HOLDOUT_MODULUS = 5


def comment_examples(consolidated: DataFrame) -> DataFrame:
    rows = consolidated.filter(F.col("comment").isNotNull() & F.col("classification").isin(*CLASSES))
    return rows.select("response_id", "comment", "classification").distinct()


def comment_class_model(consolidated: DataFrame, word_slots: int = 1 << 18) -> DataFrame:
    """Predict an answer's class from its comment (multinomial naive Bayes
    over word counts), for the held-out answers.  Words are counted in
    ``word_slots`` slots by their hash, so every word takes part and no
    vocabulary is gathered.

    Training uses answers whose id is not a multiple of five; the held-out
    answers' labels never reach the fitted pipeline.  An answer with several
    distinct comments takes the prediction of its most confident one.
    """
    shared_dir(consolidated.sparkSession)
    # Each pipeline stage's fit is a pass over its input; materializing the
    # examples once keeps those passes from rebuilding the consolidated table.
    examples = comment_examples(consolidated).checkpoint()
    train = examples.filter(F.col("response_id") % HOLDOUT_MODULUS != 0)
    held_out = examples.filter(F.col("response_id") % HOLDOUT_MODULUS == 0).drop("classification")
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="comment", outputCol="_words", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=word_slots),
        StringIndexer(inputCol="classification", outputCol="label", stringOrderType="alphabetAsc"),
        NaiveBayes(featuresCol="_counts", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])
    model = pipeline.fit(train)
    labels = model.stages[2].labels
    scored = model.transform(held_out)
    best = F.array_max(vector_to_array("probability"))
    picked = scored.select("response_id", F.struct(best.alias("p"), F.col("prediction").alias("k")).alias("_s"))
    per_answer = picked.groupBy("response_id").agg(F.max("_s").alias("_s"))
    names = F.array(*[F.lit(x) for x in labels])
    return per_answer.select("response_id", F.element_at(names, F.col("_s.k").cast("int") + 1).alias("predicted_class"))


def customer_features(consolidated: DataFrame, latest_class: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per classified respondent: purchase behaviour, profile and the
    store context of their latest answer."""
    # An answer can span several rows (lookup fan-out); the smallest context
    # is taken so the features are the same on every run.
    context = F.min(F.struct("store_type", "region_id", "customer_gender", "age")).alias("_ctx")
    latest_rows = (
        consolidated.groupBy(F.col("response_id").alias("last_response_id"), "tax_id")
        .agg(context)
        .select("last_response_id", "tax_id", "_ctx.*")
    )
    base = latest_class.join(latest_rows, ["tax_id", "last_response_id"], "left")
    acts = activity.select(F.col("tax_id").alias("_a"), "spending", "order_count")
    joined = base.join(acts, base["tax_id"] == acts["_a"], "left")
    return joined.select(
        "tax_id",
        "classification",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("double").alias("orders_12m"),
        F.coalesce(F.col("spending").cast("double"), F.lit(0.0)).alias("spending_12m"),
        F.coalesce(F.try_divide(F.col("spending").cast("double"), F.col("order_count").cast("double")), F.lit(0.0)).alias("avg_ticket_12m"),
        F.coalesce(F.col("age").try_cast("double"), F.lit(-1.0)).alias("age"),
        F.coalesce(F.upper("customer_gender"), F.lit("NI")).alias("gender"),
        F.coalesce("store_type", F.lit("unknown")).alias("store_type"),
        F.coalesce(F.col("region_id").cast("string"), F.lit("unknown")).alias("region"),
    )


def detractor_propensity(features: DataFrame) -> DataFrame:
    """Probability that each respondent is a detractor, from a logistic
    regression on purchase behaviour, profile and store context.

    Trained on respondents whose tax id hashes outside the held-out fifth;
    every respondent is scored, and ``held_out`` marks the ones the model
    did not see, so its quality can be read off them.
    """
    shared_dir(features.sparkSession)
    # One row per respondent, materialized once for the fitting passes.
    data = (
        features.withColumn("label", (F.col("classification") == "detractor").cast("double"))
        .withColumn("held_out", (F.abs(F.xxhash64("tax_id")) % HOLDOUT_MODULUS) == 0)
        .checkpoint()
    )
    categorical = ["gender", "store_type", "region"]
    numeric = ["orders_12m", "spending_12m", "avg_ticket_12m", "age"]
    pipeline = Pipeline(stages=[
        *[StringIndexer(inputCol=c, outputCol=f"_{c}_i", handleInvalid="keep") for c in categorical],
        OneHotEncoder(inputCols=[f"_{c}_i" for c in categorical], outputCols=[f"_{c}_v" for c in categorical], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + [f"_{c}_v" for c in categorical], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True),
    ])
    model = pipeline.fit(data.filter(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select(
        "tax_id",
        "classification",
        vector_to_array("probability")[1].alias("detractor_probability"),
        "held_out",
        *numeric,
    )
