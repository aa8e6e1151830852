"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed is a fixed mask over consecutive words; positions that the mask
leaves out don't matter, so a seed still hits when some of the words were
replaced.  Every position of every document is hashed under each mask and
looked up among the benchmark's seeds.  Around each hit, document and item
are compared word by word along the same alignment, and the best-matching
stretch decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.words import chunks, scramble, word_hashes

HITS = "doc_id long, item_id long, doc_start long, item_start long, length long, matched long"


@dataclass(frozen=True)
class SpacedSeeds:
    """``masks``: a 1 marks a word that counts.  A stretch is an overlap if
    at least ``identity`` of its words agree and at least ``min_words`` do,
    or all but that share of a shorter item.  The benchmark is searched in
    blocks of about ``block_chars`` characters, which bounds what each task
    holds whatever the benchmark's size."""

    masks: tuple[str, ...] = ("11011", "1101011", "10010111")
    identity: float = 0.8
    min_words: int = 13
    block_chars: int = 50_000_000


@dataclass
class ItemBlock:
    """Seeds of a block of items: sorted hashes with the place of each."""

    ids: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    seeds: dict[str, tuple[np.ndarray, np.ndarray]]


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words under the mask, for each position it fits."""
    n = len(words) - len(mask) + 1
    out = np.zeros(max(n, 0), np.uint64)
    for place, used in enumerate(mask):
        if used == "1" and n > 0:
            out = scramble(out + words[place : place + n]) + np.uint64(place)
    return out


def item_block(items: pd.DataFrame, how: SpacedSeeds) -> ItemBlock:
    """Items shorter than a mask get a seed of all their words."""
    groups = [word_hashes(group) for _, group in chunks(items["text"])]
    words = np.concatenate([w for w, _ in groups]) if groups else np.zeros(0, np.uint64)
    sizes = np.concatenate([np.diff(s) for _, s in groups]) if groups else np.zeros(0, int)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    shortest = min(map(len, how.masks))
    masks = {m: np.flatnonzero(sizes >= len(m)) for m in how.masks}
    masks |= {"1" * n: np.flatnonzero(sizes == n) for n in range(1, shortest) if (sizes == n).any()}
    seeds = {}
    for mask, members in masks.items():
        found = [seed_hashes(words[starts[i] : starts[i + 1]], mask) for i in members]
        places = [np.arange(len(h)) + starts[i] for i, h in zip(members, found, strict=True)]
        if found:
            hashes, places = np.concatenate(found), np.concatenate(places)
            order = np.argsort(hashes, kind="stable")
            seeds[mask] = hashes[order], places[order]
    return ItemBlock(items["item_id"].to_numpy(), words, starts, seeds)


def best_stretch(same: np.ndarray, identity: float) -> tuple[int, int]:
    """Start and end of the longest stretch in which at least ``identity`` of
    the words agree, without differing words at its ends."""
    surplus = np.concatenate(([0.0], np.cumsum(same - identity)))
    lowest = np.minimum.accumulate(surplus)
    begin = np.searchsorted(-lowest, -surplus - 1e-9)  # the first place from which each end has no deficit
    end = int(np.argmax(np.arange(len(surplus)) - begin))
    inside = np.flatnonzero(same[begin[end] : end]) + begin[end]
    return (int(inside[0]), int(inside[-1]) + 1) if len(inside) else (0, 0)


def overlaps(doc: np.ndarray, hits: list[tuple[np.ndarray, np.ndarray]], block: ItemBlock, how: SpacedSeeds) -> list[tuple]:
    """The best overlap of a document with each item, given seed hits as
    (places in the document, places in the block)."""
    at, place = (np.concatenate(x) for x in zip(*hits, strict=True))
    item = np.searchsorted(block.starts, place, "right") - 1
    best: dict[int, tuple] = {}
    for i, shift in np.unique(np.stack((item, at - (place - block.starts[item])), axis=1), axis=0).tolist():
        words = block.words[block.starts[i] : block.starts[i + 1]]
        first, last = max(0, -shift), min(len(words), len(doc) - shift)
        same = words[first:last] == doc[first + shift : last + shift]
        a, b = best_stretch(same, how.identity)
        matched = int(same[a:b].sum())
        if matched >= min(how.min_words, how.identity * len(words)) and matched > best.get(i, (0,) * 6)[5]:
            best[i] = (0, int(block.ids[i]), first + shift + a, first + a, b - a, matched)
    return list(best.values())


def _search(batches: Iterator[pd.DataFrame], block: ItemBlock, how: SpacedSeeds) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, rows = batch["doc_id"].to_numpy(), []
        for first, group in chunks(batch["text"]):
            words, starts = word_hashes(group)
            hits: dict[int, list] = {}
            for mask, (hashes, places) in block.seeds.items():
                own = seed_hashes(words, mask)
                left = np.searchsorted(hashes, own)
                found = np.flatnonzero(hashes[np.minimum(left, len(hashes) - 1)] == own)
                doc = np.searchsorted(starts, found, "right") - 1
                inside = found + len(mask) <= starts[doc + 1]
                found, doc = found[inside], doc[inside]
                count = np.searchsorted(hashes, own[found], "right") - left[found]
                for d in np.unique(doc):
                    mine, n = found[doc == d], count[doc == d]
                    at = np.repeat(mine, n)
                    place = places[np.repeat(left[mine], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
                    hits.setdefault(int(d), []).append((at - starts[d], place))
            for d, found in hits.items():
                rows += [(ids[first + d], *x[1:]) for x in overlaps(words[starts[d] : starts[d + 1]], found, block, how)]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in HITS.split(", ")])


def contaminated(docs: DataFrame, benchmark: DataFrame, how: SpacedSeeds = SpacedSeeds()) -> DataFrame:
    """Overlaps of ``docs`` (``doc_id``, ``text``) with ``benchmark``
    (``item_id``, ``text``).

    Returns one row per document and item that overlap, for their longest
    overlap: ``doc_id``, ``item_id``, the first word of the overlap in each,
    its ``length`` in words and how many ``matched``.  Words are separated by
    ASCII white space and compare with A-Z lower-cased.  NULL and empty texts
    overlap with nothing; repeated rows are each reported; an empty table on
    either side gives no rows.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).filter("item_id IS NOT NULL")
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = chars // how.block_chars + 1
    parts = []
    for number in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        block = docs.sparkSession.sparkContext.broadcast(item_block(own.toPandas(), how))
        parts.append(docs.select("doc_id", "text").mapInPandas(lambda rows, block=block: _search(rows, block.value, how), HITS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
