import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storepulse.llm import lm_score
from storepulse.llm.lm_score import BigramSettings, score

RNG = random.Random(4)
TOPICS = {"sea": ["wave", "salt", "boat", "sail"], "hill": ["rock", "path", "goat", "peak"]}
prose = lambda topic, n: " ".join(RNG.choice(TOPICS[topic] + ["the", "and"]) for _ in range(n))


def scored(documents, rows, target, how=BigramSettings()):
    """Scores of ``rows``; the target are the documents with the ids ``target``."""
    return score(documents(rows).withColumn("in_target", F.col("doc_id").isin(*target) if target else F.lit(None).cast("boolean")), how).collect()


def by_hand(rows, target, how):
    """The same scores, written out with dictionaries: for each document, both
    models are counted anew without it."""
    texts = {i: ["<>", *(t or "").lower().split(), "<>"] for i, t in rows}
    words = lambda ids: Counter(w for i in ids for w in texts[i][1:])
    pairs = lambda ids: Counter(p for i in ids for p in zip(texts[i], texts[i][1:]))
    size = how.unseen * len(words(texts))
    ratio = sum(words(target).values()) / sum(words(texts).values())

    def loss(ids, scale, doc):
        single, double, out = words(ids), pairs(ids), 0.0
        for a, b in zip(doc, doc[1:]):
            after = (double[a, b] * scale + how.unseen) / (single[a] * scale + size)
            alone = (single[b] * scale + how.unseen) / (sum(single.values()) * scale + size)
            out -= how.weight * math.log(after) + (1 - how.weight) * math.log(alone)
        return out / (len(doc) - 1) if len(doc) > 2 else 0.0

    others = lambda ids, i: [j for j in ids if j != i]
    return {i: loss(others(texts, i), ratio, d) - loss(others(target, i), 1, d) for i, d in texts.items()}


@pytest.mark.parametrize("how", [BigramSettings(), BigramSettings(weight=0.2, unseen=0.5)])
def test_scores_equal_models_written_out_by_hand(documents, how):
    rows = [(i, prose("sea" if i % 2 else "hill", RNG.randrange(1, 30))) for i in range(60)]
    rows += [(70, rows[5][1]), (90, None), (91, " \n"), (92, "Rare words here, rare words"), (93, "the " * 200_000)]
    target = [i for i, _ in rows if i % 2 and i < 60]
    got = {r.doc_id: r for r in scored(documents, rows, target, how)}
    assert {i: r.score for i, r in got.items()} == pytest.approx(by_hand(rows, target, how))
    assert got[90].score == got[91].score == got[90].n_words == 0
    assert (got[92].n_words, got[93].n_words) == (5, 200_000)


def test_held_out_documents_of_the_target_topic_score_higher(documents):
    rows = [(i, prose("sea" if i % 2 else "hill", 40)) for i in range(400)]
    got = scored(documents, rows, [i for i, _ in rows[:200] if i % 2])
    assert all((r.score > 0) == bool(r.doc_id % 2) for r in got if r.doc_id >= 200)


def test_being_in_the_target_does_not_lift_a_document(documents):
    rows = [(i, prose("sea", 30)) for i in range(100)] + [(200, "nothing here occurs anywhere else")]
    apart, within = (scored(documents, rows, [*range(50), *more]) for more in ([], [200]))
    one = lambda got: next(r.score for r in got if r.doc_id == 200)
    assert one(within) == pytest.approx(one(apart), abs=0.05)


def test_rare_words_count_at_any_corpus_size(documents):
    common = [(i, prose("hill", 200)) for i in range(500)]
    rows = [*common, (1000, "quay mooring"), (1001, "quay mooring"), (1002, "moor quarry"), (1003, "moor quarry")]
    got = {r.doc_id: r.score for r in scored(documents, rows, [*range(100), 1000])}
    assert got[1001] > got[1003] + 1


def test_empty_tables_and_repeated_rows(documents):
    assert scored(documents, [], []) == []
    row, = scored(documents, [(1, "a b"), (1, "a b")], [])
    assert (row.doc_id, row.n_words, row.score) == (1, 4, 0)


@pytest.mark.parametrize("block_bytes", [lm_score.BLOCK_BYTES, 500])
def test_blocks_share_their_counts(documents, monkeypatch, block_bytes):
    monkeypatch.setattr(lm_score, "BLOCK_BYTES", block_bytes)
    rows = [(i, prose("sea" if i % 2 else "hill", 20)) for i in range(80)]
    target = [i for i, _ in rows if i % 3 == 0]
    got = {r.doc_id: r.score for r in scored(documents, rows, target)}
    assert got == pytest.approx(by_hand(rows, target, BigramSettings()))


def test_target_listed_by_id(spark, documents):
    rows = [(i, prose("sea" if i % 2 else "hill", 20)) for i in range(40)] + [(None, "wave"), (50, None)]
    listed = spark.createDataFrame([(i,) for i in [*range(0, 20, 2), 2, 50, 999, None]], "doc_id int")
    by_id = {r.doc_id: r.score for r in score(documents(rows).drop("in_target"), target=listed).collect()}
    assert by_id == pytest.approx({r.doc_id: r.score for r in scored(documents, rows, [*range(0, 20, 2), 50])})


def test_words_travel_once_per_block():
    """Two thousand documents with the same few words send each word once."""
    docs = pa.table({"doc_id": range(2000), "text": [prose("sea", 50) for _ in range(2000)], "in_target": [False] * 2000})
    sent = lm_score._ask((pa.scalar(0),), docs, 4)
    grams = np.concatenate(lm_score._unpacked(sent["grams"]))
    assert len(sent) == 4 and len(grams) == len(set(grams.tolist())) <= 7 + 7 * 7
    assert sum(sent[c].nbytes for c in ("grams", "uses", "target_uses")) < 4000
