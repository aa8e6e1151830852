"""Toxicity scores on made-up texts with a few made-up insults."""

import random

import pytest
from pyspark.sql import functions as F

from storepulse.llm import toxicity

SCHEMA = "doc_id long, text string, toxic int, stem string, found string, docs long, score string"
INSULTS = ["grobnak", "flimmel", "snorrling"]


def invented(n, seed):
    rng = random.Random(seed)
    common = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(300)]
    rows = []
    for i in range(n):
        words, bad = rng.choices(common, k=rng.randrange(5, 60)), i % 5 == 0
        if bad:
            words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "s", "en"])
        # Every third document has no label; a few labels are wrong.
        rows.append((i, " ".join(words), None if i % 3 == 0 else int(bad != (i % 50 == 7)), "x", "y", 1, "z"))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.learn(spark.createDataFrame(invented(800, 1), SCHEMA))


def test_unseen_documents_are_told_apart(spark, model):
    rows = invented(400, 1 + 1)
    got = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert all((got[r[0]] >= 0.3) == (r[0] % 5 == 0) for r in rows)


def test_odd_texts_have_a_low_score(spark, model):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "!?" * 3), (5, "abcdef " * 200_000), (5, None), (6, "fine " * 100_000 + "grobnak")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.score >= 0.3) for r in toxicity.score(docs, model).collect())
    assert got == [(1, False), (2, False), (3, False), (4, False), (5, False), (5, False), (6, True)]


@pytest.mark.parametrize("labels", ["none", "clean", "empty"])
def test_without_examples_nothing_is_toxic(spark, labels):
    docs = spark.createDataFrame(invented(30, 3), SCHEMA).withColumn("toxic", F.lit(0 if labels == "clean" else None).cast("int"))
    model = toxicity.learn(docs.limit(0) if labels == "empty" else docs)
    assert all(0 <= r.score < 0.3 for r in toxicity.score(docs, model).collect())
