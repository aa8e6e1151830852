from collections import defaultdict

import pytest

from storepulse.llm.mixing import Curriculum, in_training_order, mix, targets

ROWS = [(i, " ".join(["w"] * (1 + i % 37)), f"s{i % 7}") for i in range(700)] + [(i, "hot words here", "a") for i in range(1000, 1600)]
ROWS += [(2000, "no source at all", None), (2001, None, "s1"), (2002, "", "s2"), (2003, " \t", "empty"), (2004, "é e x\ny ", "s3")]


def test_targets_share_out_what_small_sources_cannot_give():
    got = targets({"a": 10, "b": 1000, "c": 500, None: 0}, Curriculum())
    assert got["a"] == 30 and got[None] == 0
    assert sum(got.values()) == pytest.approx(1510)
    assert got["b"] / got["c"] == pytest.approx(2)


def test_sources_meet_their_targets_and_no_document_is_overused(documents):
    rows = mix(documents(ROWS), Curriculum(bucket_docs=50)).collect()
    assert len(rows) == len(ROWS)
    source = {r[0]: r[2] for r in ROWS}
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r["size"] == len((dict((x[0], x[1]) for x in ROWS)[r.doc_id] or "").replace(" ", "_").split())
        assert 0 <= r.taken <= 3 * r["size"]
        assert r.taken == sum(c.words for c in r.copies) and all(0 <= c.position <= 1 for c in r.copies)
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(taken[s] == round(target[s]) for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, mix(documents(ROWS[::-1]), Curriculum(bucket_docs=50)).collect()))


def test_rising_weight_places_words_later(documents):
    rows = [(i, "w w w w", "ab"[i % 2]) for i in range(2000)]
    plan = Curriculum(weights=(1,), slopes=(0.8, -0.8))
    order = in_training_order(documents(rows), plan).collect()
    assert len(order) == 2000
    early = sum(r.source == "a" for r in order[:1000]) / 1000
    assert early == pytest.approx((1 - 0.8 / 2) / 2, abs=0.02)  # integral of the weight over the first half


def test_training_order_keeps_columns_and_cuts_the_last_copy(documents):
    docs = documents([(1, "one two three four", "a"), (2, "five six", "b"), (2, "five six", "b")])
    got = in_training_order(docs, Curriculum(weights=(1, 1)))
    assert got.columns == [*docs.columns, "training_position"]
    assert in_training_order(got).columns == got.columns
    words = defaultdict(int)
    for r in got.collect():
        words[r.source] += len(r.text.split())
        assert r.n_chars == len(r.text)
    assert words["a"] == 4 and words["b"] == 4


def test_empty_table(documents):
    assert mix(documents([])).collect() == [] and in_training_order(documents([])).collect() == []
