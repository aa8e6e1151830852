"""Scoring documents by cross-entropy difference.

Two word bigram models, one of a target corpus and one of the background,
share a vocabulary.  A document's score is the mean difference of its words'
losses: above zero, it reads more like the target than like the background.

Every word and every pair of the corpus has counts of its own.  Documents are
dealt into blocks of bounded size, and the hashes of words and pairs into as
many ranges.  Each block sends its distinct hashes once, range by range; a
range adds up what all blocks sent and answers each with the totals in the
order of its question.  So no task holds a whole model, and a word that a
block uses in a thousand documents travels once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.words import chunks, scramble, word_hashes

_EDGE = np.uint64(2)  # stands before the first and after the last word
_STEP = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 16 << 20  # of text


@dataclass(frozen=True)
class BigramSettings:
    """A word's loss is ``weight`` times its loss after the word before it
    plus ``1 - weight`` times its loss by itself.  ``unseen`` is added to each
    count, so that what a corpus lacks stays possible."""

    weight: float = 0.7
    unseen: float = 0.01


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (even) and pairs of words (odd) of each text, its
    edge included, and the number of the text that each is from."""
    words, starts = word_hashes(texts)
    lengths = np.diff(starts)
    text = np.repeat(np.arange(len(texts)), lengths + 1)
    token = np.insert(words & ~np.uint64(1), starts[:-1], _EDGE)
    # The edge of the next text also closes this one.
    pair = scramble(scramble(token) * _STEP + np.append(token[1:], _EDGE)) | np.uint64(1)
    return np.concatenate((token, pair)).view(np.int64), np.concatenate((text, text))


def _texts(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a block, and which of them are in the target.  Rows
    without ``in_target`` are no documents, but list ids of the target."""
    docs = block.filter(pc.is_valid(block["in_target"]))
    listed = block.filter(pc.is_null(block["in_target"]))["doc_id"]
    return docs, pc.or_(docs["in_target"], pc.is_in(docs["doc_id"], value_set=listed.combine_chunks())).to_numpy()


def _pieces(docs: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grams of all documents and the row that each is from."""
    for first, group in chunks(docs["text"].to_pylist()):
        grams, text = _grams(group)
        yield grams, first + text


def _total(grams: np.ndarray, *uses: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sorted distinct grams, the place of each gram among them, and sums."""
    found, at = np.unique(grams, return_inverse=True)
    return found, at, [np.bincount(at, x, len(found)).astype(np.int64) for x in uses]


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The runs of ``values`` between ``ends``, compressed.  Of each run all
    first bytes come first, then all second ones and so on: the high bytes of
    counts and of sorted hashes hardly vary."""
    runs = (values[a:b].astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in pairwise(ends))
    return pa.array([pa.compress(run, "zstd", asbytes=True) for run in runs], pa.binary())


def _unpacked(runs: pa.ChunkedArray) -> list[np.ndarray]:
    opened = (pa.input_stream(pa.py_buffer(run), compression="zstd").read() for run in runs.to_pylist())
    return [np.frombuffer(run, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel() for run in opened]


def _ask(key: tuple[pa.Scalar, ...], block: pa.Table, ranges: int) -> pa.Table:
    """A block's distinct grams with their uses in all its texts and in those
    of the target: one row per range of hashes, also if it has none there."""
    docs, wanted = _texts(block)
    parts = [(np.zeros(0, np.int64),) * 3]
    for grams, text in _pieces(docs):
        found, _, uses = _total(grams, np.ones(len(grams)), wanted[text])
        parts.append((found, *uses))
    found, _, (uses, target) = _total(*map(np.concatenate, zip(*parts, strict=True)))
    edges = np.array([-(2**63) + (i << 64) // ranges for i in range(1, ranges)], np.int64)
    ends = np.concatenate(([0], np.searchsorted(found, edges), [len(found)]))
    return pa.table({
        "block": pa.array([key[0].as_py()] * ranges, pa.int64()), "range": pa.array(range(ranges), pa.int64()),
        "grams": _packed(found, ends), "uses": _packed(uses, ends), "target_uses": _packed(target, ends),
    })


def _answer(asked: pa.Table) -> pa.Table:
    """The totals of a range's grams for every block, in the order in which it
    asked, and those of all words in the range."""
    grams = _unpacked(asked["grams"])
    ends = np.cumsum([0, *map(len, grams)])
    found, at, (uses, target) = _total(np.concatenate(grams), *(np.concatenate(_unpacked(asked[c])) for c in ("uses", "target_uses")))
    is_word = found & 1 == 0
    size = {"words": is_word.sum(), "all_uses": uses[is_word].sum(), "all_target": target[is_word].sum()}
    return pa.table({
        "block": asked["block"], "range": asked["range"], "uses": _packed(uses[at], ends), "target_uses": _packed(target[at], ends),
        **{name: pa.array([int(n)] * len(asked), pa.int64()) for name, n in size.items()},
    })


def _rate(block: pa.Table, answers: pa.Table, how: BigramSettings) -> pa.Table:
    """Both losses of each document in a block."""
    docs, wanted = _texts(block)
    answers = answers.sort_by("range")
    uses, target = (np.concatenate(_unpacked(answers[c])) for c in ("uses", "target_uses"))
    words, all_uses, all_target = (pc.sum(answers[c]).as_py() for c in ("words", "all_uses", "all_target"))
    vocabulary, ratio = how.unseen * max(words, 1), all_target / max(all_uses, 1)
    pieces = list(_pieces(docs))
    found = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.unique(grams) for grams, _ in pieces)]))

    ids = docs["doc_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    number, n = ids.indices.to_numpy(), len(ids.dictionary)
    tokens, texts, own_target, target_loss, background_loss = np.zeros((5, n))
    for grams, text in pieces:
        # How often each text uses each of its grams; the models that rate it go without these uses.
        pair, own = np.unique(text * len(found) + np.searchsorted(found, grams), return_counts=True)
        text, at = np.divmod(pair, len(found))
        doc, is_word, within = number[text], found[at] & 1 == 0, wanted[text]

        def loss(others: np.ndarray) -> np.ndarray:
            """What the grams add to each document's loss, but for the corpus size."""
            single, after = np.log(others + how.unseen), np.log(others + vocabulary)
            return np.bincount(doc, own * np.where(is_word, how.weight * after - (1 - how.weight) * single, -how.weight * single), n)

        tokens += np.bincount(doc, own * is_word, n)
        texts += np.bincount(doc, own * (found[at] == int(_EDGE)), n)
        own_target += np.bincount(doc, own * (is_word & within), n)
        target_loss += loss(target[at] - own * within)
        background_loss += loss((uses[at] - own) * ratio)

    n_words = (tokens - texts).astype(np.int64)
    mean = lambda total, corpus: np.where(n_words > 0, total / tokens + (1 - how.weight) * np.log(corpus + vocabulary), 0.0)
    return pa.table({
        "doc_id": ids.dictionary, "n_words": n_words,
        "target_loss": mean(target_loss, all_target - own_target), "background_loss": mean(background_loss, (all_uses - tokens) * ratio),
    })


def score(docs: DataFrame, how: BigramSettings = BigramSettings(), target: DataFrame | None = None) -> DataFrame:
    """How much more each document reads like the target corpus, the rows of
    ``docs`` (``doc_id``, ``text``, ``in_target``) where ``in_target`` holds,
    than like all of ``docs``.  ``target`` can list the ``doc_id`` of the
    target's documents instead, which spares a join with all texts.

    Returns one row per ``doc_id``: ``doc_id``, ``n_words``, the mean loss per
    word under each model and their difference ``score``.  No document is part
    of the models that score it; a copy of it is.  The background's counts are
    scaled to the size of the target, so that a large corpus isn't surer of
    its words than a small one.  A NULL ``in_target`` counts as false.  A text
    without words, or NULL, has score 0, and so has every text if the target
    is empty.  Rows with the same ``doc_id`` are scored together, each by
    models that hold the others.  An empty table returns no rows.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    within = F.coalesce("in_target", F.lit(False)) if target is None else F.lit(False)
    rows = docs.select(doc_id, "text", within.alias("in_target"))
    blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    if target is not None:
        rows = rows.unionByName(target.filter("doc_id IS NOT NULL").select(doc_id, F.lit(None).cast("string").alias("text"), F.lit(None).cast("boolean").alias("in_target")))
    # Both uses of the blocks read one shuffle of the texts.
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))).groupBy("block")

    def ask(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        return _ask(key, block, blocks)

    def rate(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _rate(block, answers, how)

    asked = dealt.applyInArrow(ask, "block long, range long, grams binary, uses binary, target_uses binary")
    answers = asked.groupBy("range").applyInArrow(
        _answer, "block long, range long, uses binary, target_uses binary, words long, all_uses long, all_target long"
    )
    rated = dealt.cogroup(answers.groupBy("block")).applyInArrow(rate, "doc_id long, n_words long, target_loss double, background_loss double")
    return rated.withColumn("score", F.col("background_loss") - F.col("target_loss"))
