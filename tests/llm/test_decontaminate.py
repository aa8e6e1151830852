import random

import numpy as np

from storepulse.llm.decontaminate import SpacedSeeds, best_stretch, contaminated

RNG = random.Random(2)
prose = lambda n: [f"w{RNG.randrange(5000)}" for _ in range(n)]
ITEMS = [prose(40) for _ in range(20)] + [["tiny", "item", "x"], ["Same"] * 16]


def run(spark, documents, rows, items=None, how=SpacedSeeds()):
    items = [(i, " ".join(w)) for i, w in enumerate(ITEMS)] + [(90, None), (91, "")] if items is None else items
    return contaminated(documents(rows), spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS doc_id"), how).collect()


def test_planted_passages_are_found_and_clean_documents_are_not(spark, documents):
    rows, planted = [], {}
    for i in range(200):
        words = prose(RNG.choice([0, 3, 300]))
        if i % 2:
            item = RNG.randrange(20)
            part = [w if RNG.random() > 0.1 else "other" for w in ITEMS[item]]  # up to a tenth replaced
            part = part[: RNG.choice([25, 40])]
            if sum(a == b for a, b in zip(part, ITEMS[item], strict=False)) < 0.85 * len(part):
                part = ITEMS[item]
            at = RNG.randrange(len(words) + 1)
            words[at:at] = [w.upper() for w in part]
            planted[i] = item
        rows.append((i, " \n".join(words)))
    rows += [(500, None), (501, ""), (502, " ".join(prose(100_000) + ITEMS[0])), (503, "a tiny item x y"), (503, "a tiny item x y")]
    got = run(spark, documents, rows)
    assert {r.doc_id: r.item_id for r in got if r.doc_id < 500} == planted
    assert sorted((r.doc_id, r.item_id, r.doc_start) for r in got if r.doc_id >= 500) == [(502, 0, 100_000), (503, 20, 1), (503, 20, 1)]
    assert all(r.matched >= 0.8 * r.length for r in got)


def test_blocks_of_the_benchmark_give_the_same_result(spark, documents):
    rows = [(i, " ".join(prose(20) + ITEMS[i % 20])) for i in range(40)]
    assert sorted(run(spark, documents, rows)) == sorted(run(spark, documents, rows, how=SpacedSeeds(block_chars=1000)))


def test_empty_tables(spark, documents):
    assert run(spark, documents, []) == [] and run(spark, documents, [(1, "a b c")], items=[]) == []


def test_best_stretch():
    assert best_stretch(np.array([0, 0, 1, 1, 1, 1, 1, 0, 1, 1, 1, 1, 1, 0, 0], bool), 0.8) == (2, 13)
