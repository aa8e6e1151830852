"""Merkle manifests against a plain tree built in memory."""

import hashlib
from collections import defaultdict

import pytest

from storepulse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, block long, leaf string, root string"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def plain_tree(leaves):
    """Root and, per leaf, its siblings from below."""
    at, proofs = list(range(len(leaves))), [[] for _ in leaves]
    while len(leaves) > 1:
        for leaf, i in enumerate(at):
            run = leaves[i - i % 8 : i - i % 8 + 8]
            proofs[leaf] += run[: i % 8] + run[i % 8 + 1 :]
            at[leaf] = i // 8
        leaves = [digest(leaves[i : i + 8]) for i in range(0, len(leaves), 8)]
    return leaves[0], proofs


def plain_manifest(rows):
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[2]].append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        members = sorted(by_lang[lang], key=lambda r: (r[0], plain_leaf(r)))
        trees[lang] = (members, *plain_tree([plain_leaf(r) for r in members]))
    root, tops = plain_tree([trees[lang][1] for lang in langs])
    out = []
    for lang, top in zip(langs, tops):
        members, subroot, proofs = trees[lang]
        out += [(r[0], plain_leaf(r), subroot, root, digest(p + top)) for r, p in zip(members, proofs)]
    return sorted(out)


def document(i, lang, text="Some Text"):
    return (i, None if i % 7 == 0 else "web", lang, len(text or ""), text, "x", 1, "y", "z")


# One language has 150 documents: 19 blocks of 8, so whole subtrees of blocks
# and a last one with empty seats exchange their roots in two rounds.
TABLES = {
    "many": [document(i, "en") for i in range(150)] + [document(1000 + i, None, "Ünïcode " * i) for i in range(9)] + [document(2000, "zz", None), document(2001, "de", "")],
    "languages": [document(i, f"l{i % 70}") for i in range(75)],
    "single": [document(5, "en")],
    "repeated": [document(5, "en")] * 2 + [document(5, "en", "other")],
}


@pytest.mark.parametrize("name, block_levels", [("many", 1), ("many", 2), ("languages", 1), ("single", 4), ("repeated", 4)])
def test_equals_a_plain_tree(spark, name, block_levels):
    docs = spark.createDataFrame(TABLES[name], SCHEMA).repartition(5)
    got = manifest.verify(docs, docs, block_levels)
    rows = got.collect()
    assert sorted(tuple(r)[:5] for r in rows) == plain_manifest(TABLES[name])
    if name != "repeated":
        assert all(r.verified and r.folded_root == r.root for r in rows)


def test_altered_and_missing_documents_are_found(spark):
    rows = TABLES["many"]
    received = [document(3, "en", "some text") if r[0] == 3 else r for r in rows if r[0] != 4]
    got = manifest.verify(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(received, SCHEMA), 1)
    assert {r.doc_id: r.folded_root is None for r in got.filter("NOT verified").collect()} == {3: False, 4: True}


def test_an_empty_table_has_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.verify(none, none).collect() == []
