import hashlib
import re

from storepulse.llm.exact_dedup import DigestIndex, deduplicate, new_index
from storepulse.session import new_path

ROWS = [(5, "a b"), (3, "ab"), (4, "a\tb"), (7, None), (8, ""), (9, " \n"), (10, "a b"), (11, "é"), (12, "x" * 100_000), (13, "x" * 100_000 + " ")]


def brute_force(rows):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    out = set()
    for i, text in rows:
        same = [(-len(t or ""), j) for j, t in rows if norm(t) == norm(text)]
        keep = min(same)[1]
        out.add((i, keep, len(same), i == keep, hashlib.sha256(norm(text).encode()).hexdigest()))
    return out


def test_longest_then_smallest_id_stays(spark, documents):
    assert {tuple(r) for r in deduplicate(documents(ROWS), new_index(spark)).collect()} == brute_force(ROWS)


def test_later_batches_are_compared_with_the_index(spark, documents):
    path = new_path(spark, "index-test")
    first = DigestIndex("digests_first_run", path, buckets=4)
    deduplicate(documents(ROWS), first).collect()
    again = DigestIndex("digests_second_run", path, buckets=4)  # as another session would open it
    got = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(documents([(1, "a    b"), (2, "new"), (5, "a b")]), again).collect()}
    assert got == {1: (4, False), 2: (2, True), 5: (4, False)}
    assert again.open(spark).count() == len({r[4] for r in brute_force(ROWS)}) + 1


def test_index_is_read_by_bucket_without_a_shuffle(spark, documents):
    index = new_index(spark, buckets=4)
    known = index.open(spark)
    batch = documents(ROWS).selectExpr("text AS digest").distinct()
    plan = batch.join(known.hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_empty_table(spark, documents):
    assert deduplicate(documents([]), new_index(spark)).collect() == []
