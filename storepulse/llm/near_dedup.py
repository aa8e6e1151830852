"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles.  Its sketch splits the hash
range into registers and keeps, for the smallest hash in each, the number of
leading zeros and a few mantissa bits: 16 bits in place of 64.  Documents
that agree on all registers of a band share a bucket and are compared.

First each is compared with the next ones in the order of the registers that
follow, which puts the most similar documents of a large bucket side by side
and joins most of a large group by few comparisons.  Then every two documents
of a bucket that are still in different groups are compared.  A large bucket
is cut into blocks for this, and each two blocks meet in a task of their own,
so no bucket has to fit one task; blocks of the bucket's largest group don't
meet each other.

Two bits of many more registers travel with each document and sort out most
dissimilar pairs on the spot.  Pairs whose estimated similarity, corrected for
registers that agree by chance, can reach the threshold are confirmed on the
full shingle sets, and confirmed links are joined into groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.marks import marked, marks
from storepulse.llm.words import chunks, scramble, shingles, word_hashes
from storepulse.operators.components import connected_components
from storepulse.session import stored

MANTISSA_BITS = 10
OUTLINE = 224  # registers of which a document's outline keeps two bits each
OUTLINE_COLUMNS = [f"outline_{i}" for i in range(OUTLINE // 32)]
MEETING = ["bucket", "low", "high"]  # two blocks of a bucket that are compared


@dataclass(frozen=True)
class NearDuplicates:
    """Documents are linked when ``100 * intersection >= percent * union`` of
    their sets of ``shingle_words``-word shingles.  With ``bands`` bands of
    ``band_registers`` registers, a pair at 80 percent shares no band with a
    probability of about 3 in a million.  ``neighbours`` and ``block`` (rows
    of a bucket that go to a task together) only change the work, not the
    pairs that are compared in the end."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_registers: int = 6
    neighbours: int = 8
    block: int = 1000

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def sketch(hashes: np.ndarray, registers: int) -> np.ndarray:
    """Registers of a sorted hash set; 0 marks an empty one.

    The hash range is cut into equal parts, so a sorted set has each part's
    smallest value first."""
    scaled = (hashes >> np.uint64(32)) * np.uint64(registers)
    part = (scaled >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    fraction, exponent = np.frexp((scaled[first] & np.uint64(0xFFFFFFFF)).astype(np.float64) + 1)
    out = np.zeros(registers, np.uint16)
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    out[part[first]] = (exponent.astype(np.uint16) << MANTISSA_BITS) | mantissa
    return out


def chance_agreement(a: np.ndarray, b: np.ndarray, registers: int) -> np.ndarray:
    """Probability that a register of two unrelated sets of the given sizes
    agrees: both minima must have the same exponent and mantissa."""
    edges = np.concatenate(([0.0], 2.0 ** np.arange(-32, 1)))
    left = np.exp(-np.outer(a / registers, edges))
    right = np.exp(-np.outer(b / registers, edges))
    return (-np.diff(left) * -np.diff(right)).sum(1) / (1 << MANTISSA_BITS)


def estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity of pairs of sketches (rows), and the number of
    registers it rests on."""
    used = ((left != 0) | (right != 0)).sum(1)
    agree = ((left == right) & (left != 0)).sum(1)
    chance = chance_agreement(n_left, n_right, left.shape[1]) * used
    return np.clip((agree - chance) / np.maximum(used - chance, 1e-9), 0, 1), used


def _sketches(batches: Iterator[pd.DataFrame], how: NearDuplicates) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for first, group in chunks(batch["text"]):
            words, starts = word_hashes(group)
            rows = []
            for i, (a, b) in enumerate(zip(starts, starts[1:], strict=False)):
                found = shingles(words[a:b], how.shingle_words)
                digest = int(scramble(found + np.uint64(len(found))).sum(dtype=np.uint64).astype(np.int64))
                rows.append((ids[first + i], len(found), digest, sketch(found, how.registers).tobytes() if len(found) else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_hash", "registers"])


def _band_keys(batches: Iterator[pd.DataFrame], how: NearDuplicates) -> Iterator[pd.DataFrame]:
    """For each document and band: the hash of the band's registers, the next
    eight registers, shortened to 8 bits each, as sort order, and the outline
    of the registers that follow the band."""
    r = how.band_registers
    factors = scramble(np.arange(1, r + 1, dtype=np.uint64))
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.iloc[at : at + 2000]
            table = np.frombuffer(b"".join(part["registers"]), np.uint16).reshape(len(part), how.registers)
            around = np.tile(table, 2 + OUTLINE // how.registers)
            small = scramble(around.astype(np.uint64)) & np.uint64(0xFF)
            bits = np.stack((small & np.uint64(1), small & np.uint64(2)), axis=2).astype(bool).reshape(len(part), -1)
            for band in range(how.bands):
                own = around[:, band * r : band * r + r]
                used = own.any(axis=1)
                key = scramble((own.astype(np.uint64) * factors).sum(1, dtype=np.uint64) + np.uint64(band))
                after = np.zeros(len(part), np.uint64)
                for i in range(8):
                    after = (after << np.uint64(8)) | small[:, band * r + r + i]
                outline = np.packbits(bits[:, 2 * (band * r + r) :][:, : 2 * OUTLINE], axis=1).view(np.int64)
                yield pd.DataFrame(
                    {
                        "bucket": key.view(np.int64),
                        "after": after.view(np.int64),
                        "doc_id": part["doc_id"].to_numpy(),
                        "size": part["n_shingles"].to_numpy(),
                        "component": part["component"].to_numpy(),
                        **dict(zip(OUTLINE_COLUMNS, outline.T, strict=True)),
                    }
                )[used]


def _plausible(left: np.ndarray, right: np.ndarray, how: NearDuplicates) -> np.ndarray:
    """Pairs (rows of ``_band_keys``) that are not in one component yet, whose
    sizes allow the similarity and whose outlines differ in no more registers
    than those of a pair at the threshold can: at most one for each shingle
    that only one document has, and at most three standard errors above the
    mean.  A register that differs shows in two bits three times out of four."""
    small, large = np.minimum(left["size"], right["size"]), np.maximum(left["size"], right["size"])
    differ = np.zeros(len(left), np.int64)
    for name in OUTLINE_COLUMNS:
        bits = (left[name] ^ right[name]).view(np.uint64)
        differ += np.bitwise_count((bits | (bits >> np.uint64(1))) & np.uint64(0x5555555555555555))
    wanted = how.percent / 100
    union = (small + large) / (1 + wanted)
    mean = 0.75 * (1 - wanted) * OUTLINE * -np.expm1(-union / how.registers)
    most = np.minimum((1 - wanted) * union + 1e-6, mean + 3 * np.sqrt(mean))
    return (100 * small >= how.percent * large) & (differ <= most) & (left["component"] != right["component"])


def _neighbours(batches: Iterator[pd.DataFrame], how: NearDuplicates, compared: int, neighbours: int) -> Iterator[pd.DataFrame]:
    """Plausible pairs from rows sorted by bucket and order: each document
    with the ``neighbours`` following ones, but for the first ``compared``,
    which an earlier search has decided."""
    kept = None
    for batch in batches:
        rows = batch.to_records(index=False)
        old = 0 if kept is None else len(kept)
        if old:
            rows = np.concatenate((kept, rows))
        bucket = rows["bucket"]
        pairs = []
        for step in range(compared + 1, neighbours + 1):
            same = np.flatnonzero(bucket[step:] == bucket[:-step])
            same = same[same + step >= old]
            pairs.append((rows[same], rows[same + step]))
        kept = rows[-neighbours:]
        found = [np.stack((x["doc_id"], y["doc_id"]))[:, _plausible(x, y, how)] for x, y in pairs]
        a, b = np.sort(np.concatenate(found, axis=1), axis=0)
        yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()


def _shared_buckets(texts: DataFrame, how: NearDuplicates) -> DataFrame:
    """Buckets that hold documents of different components: the component
    with the most rows (``main``), and into how many blocks its rows and the
    others are cut.  A bucket of one block has no blocks of its main component."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _band_keys(batches, how):
            yield rows[["bucket", "component"]]

    counts = texts.mapInPandas(keys, "bucket long, component long").groupBy("bucket", "component").agg(F.count("*").alias("n"))
    buckets = counts.groupBy("bucket").agg(F.sum("n").alias("rows"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("main"))
    whole = F.col("rows") <= how.block
    blocks = lambda n: F.ceil(n / how.block)
    return buckets.filter("rows > most").select(
        "bucket",
        "main",
        F.when(whole, 1).otherwise(blocks(F.col("rows") - F.col("most"))).alias("other_blocks"),
        F.when(whole, 0).otherwise(blocks(F.col("most"))).alias("main_blocks"),
    )


def _meetings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``MEETING``, cut so that blocks that meet stay together."""
    kept = None
    for batch in batches:
        rows = batch if kept is None else pd.concat((kept, batch), ignore_index=True)
        if not len(rows):
            continue
        # The last meeting may go on in the next batch.
        end = len(rows) - int((rows[MEETING] == rows[MEETING].iloc[-1]).all(axis=1).sum())
        kept = rows.iloc[end:]
        if end:
            yield rows.iloc[:end]
    if kept is not None:
        yield kept


def _begins(rows: pd.DataFrame) -> np.ndarray:
    """First row of each meeting, and the number of rows."""
    keys = rows[MEETING].to_numpy()
    return np.concatenate(([0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(rows)]))


def _with_partner(batches: Iterator[pd.DataFrame], how: NearDuplicates) -> Iterator[pd.DataFrame]:
    """Rows that form a plausible pair with another row of their meeting."""
    for part in _meetings(batches):
        begins = _begins(part)
        ends = np.repeat(begins[1:], np.diff(begins))
        rows = part.to_records(index=False)
        size, component = part["size"].to_numpy(), part["component"].to_numpy()
        found = np.zeros(len(rows), bool)
        left, step = np.arange(len(rows)), 0
        while len(left):
            step += 1
            left = left[left + step < ends[left]]
            right = left + step
            new = (component[left] != component[right]) & ~(found[left] & found[right])
            new &= 100 * np.minimum(size[left], size[right]) >= how.percent * np.maximum(size[left], size[right])
            x, y = left[new], right[new]
            if len(x):
                good = _plausible(rows[x], rows[y], how)
                found[x[good]] = found[y[good]] = True
        yield part.loc[found, [*MEETING, "doc_id", "component"]]


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of values that each two sets share."""
    values, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[place] > 1
    column = (np.cumsum(uses > 1) - 1)[place[shared]]
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[shared]
    order = np.argsort(column)
    column, owner = column[order], owner[order]
    out = np.zeros((len(sets), len(sets)))
    width = 4096
    for first in range(0, int((uses > 1).sum()), width):
        a, b = np.searchsorted(column, (first, first + width))
        holds = np.zeros((len(sets), int(column[b - 1]) + 1 - first), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        out += holds @ holds.T
    return out


def _confirmed(batches: Iterator[pd.DataFrame], how: NearDuplicates) -> Iterator[pd.DataFrame]:
    """Links between the full shingle sets of a meeting: as many as join what
    all links join, so never more than rows."""
    for part in _meetings(batches):
        ids, components, sets = part["doc_id"].to_numpy(), part["component"].to_numpy(), part["shingles"].to_numpy()
        begins, links = _begins(part), []
        for a, b in zip(begins, begins[1:], strict=False):
            size, common = np.array([len(x) for x in sets[a:b]]), _common(list(sets[a:b]))
            linked = (100 * common >= how.percent * (size[:, None] + size - common)) & (components[a:b, None] != components[a:b])
            new = np.ones(b - a, bool)
            for root in np.flatnonzero(linked.any(axis=1)):
                reached = [root] if new[root] else []
                new[root] = False
                while reached:
                    at = reached.pop()
                    found = np.flatnonzero(linked[at] & new)
                    new[found] = False
                    reached.extend(found)
                    links.extend((ids[a + at], ids[a + x]) for x in found)
        yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def _likely(batches: Iterator[pd.DataFrame], how: NearDuplicates) -> Iterator[pd.DataFrame]:
    """Pairs whose estimate is at most four standard errors below the threshold."""
    wanted = how.percent / 100
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch[c]), np.uint16).reshape(len(batch), -1) for c in ("registers_a", "registers_b"))
        value, used = estimate(left, right, batch["n_a"].to_numpy(), batch["n_b"].to_numpy())
        yield batch.loc[value >= wanted - 4 * np.sqrt(wanted * (1 - wanted) / np.maximum(used, 1)) - 1 / np.maximum(used, 1), ["a", "b"]]


def _sets(batches: Iterator[pd.DataFrame], how: NearDuplicates, wanted: np.ndarray) -> Iterator[pd.DataFrame]:
    """Full shingle sets of the documents whose bit is marked."""
    for batch in batches:
        batch = batch[marked(wanted, batch["hash"].to_numpy())]
        ids = batch["doc_id"].to_numpy()
        for first, group in chunks(batch["text"]):
            words, starts = word_hashes(group)
            found = [shingles(words[a:b], how.shingle_words).view(np.int64) for a, b in zip(starts, starts[1:], strict=False)]
            yield pd.DataFrame({"doc_id": ids[first : first + len(group)], "shingles": found})


KEYS = "bucket long, after long, doc_id long, size long, component long" + "".join(f", {c} long" for c in OUTLINE_COLUMNS)


def _near_pairs(texts: DataFrame, how: NearDuplicates, compared: int, neighbours: int) -> DataFrame:
    """Plausible pairs of documents close to each other in a bucket's order."""
    return (
        texts.mapInPandas(lambda rows: _band_keys(rows, how), KEYS)
        .repartitionByRange("bucket", "after", "doc_id")
        .sortWithinPartitions("bucket", "after", "doc_id")
        .mapInPandas(lambda rows: _neighbours(rows, how, compared, neighbours), "a long, b long")
        .distinct()
    )


def _shingle_sets(docs: DataFrame, ids: DataFrame, how: NearDuplicates) -> DataFrame:
    """Shingle sets of the documents in ``ids`` (column ``id``), and of a few
    more.  The texts are read again where they lie; only sets that are needed
    are shuffled."""
    wanted = docs.sparkSession.sparkContext.broadcast(marks(ids, F.xxhash64("id")))
    hashed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("hash"))
    return stored(hashed.mapInPandas(lambda rows: _sets(rows, how, wanted.value), "doc_id long, shingles array<long>"), "shingle-sets").dropDuplicates(["doc_id"])


def _all_links(docs: DataFrame, texts: DataFrame, how: NearDuplicates) -> DataFrame:
    """Links that join all texts of different components that share a bucket
    and are similar.  Pairs are formed and confirmed inside the tasks: a large
    group has far more of them than rows."""
    buckets = stored(_shared_buckets(texts, how), "shared-buckets")
    wanted = texts.sparkSession.sparkContext.broadcast(marks(buckets, F.col("bucket")))

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _band_keys(batches, how):
            yield rows[marked(wanted.value, rows["bucket"].to_numpy())]

    # Blocks of the other components come first; each of them meets every
    # block, itself included.
    spread = lambda n: F.pmod(F.xxhash64("doc_id"), n)
    is_main = (F.col("main_blocks") > 0) & (F.col("component") == F.col("main"))
    block = F.when(is_main, F.col("other_blocks") + spread(F.col("main_blocks"))).otherwise(spread(F.col("other_blocks")))
    partners = F.when(is_main, F.col("other_blocks")).otherwise(F.col("other_blocks") + F.col("main_blocks"))
    columns = ["doc_id", "size", "component", *OUTLINE_COLUMNS]
    meeting = (
        texts.mapInPandas(keys, KEYS)
        .join(buckets, "bucket")
        .select("bucket", *columns, block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), partners - 1)).alias("partner"))
        .select("bucket", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), *columns)
    )
    together = lambda rows: rows.repartition(*MEETING).sortWithinPartitions(*MEETING)
    schema = "bucket long, low long, high long, doc_id long, component long"
    found = stored(together(meeting).mapInPandas(lambda rows: _with_partner(rows, how), schema), "similar-rows")
    sets = _shingle_sets(docs, found.select(F.col("doc_id").alias("id")), how)
    return together(found.join(sets, "doc_id")).mapInPandas(lambda rows: _confirmed(rows, how), "a long, b long").distinct()


def _links(docs: DataFrame, texts: DataFrame, pairs: DataFrame, how: NearDuplicates) -> DataFrame:
    """The pairs of texts that their full shingle sets confirm."""
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("registers").alias(f"registers_{c}"))
    likely = stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(lambda rows: _likely(rows, how), "a long, b long"), "likely-pairs")
    sets = _shingle_sets(docs, likely.selectExpr("a AS id").union(likely.selectExpr("b AS id")), how)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        likely.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        .filter(100 * common >= how.percent * (F.size("shingles_a") + F.size("shingles_b") - common))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """Groups of near-duplicates in ``docs`` (``doc_id``, ``text``).

    Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links lead to, the
    document's own included) and ``kept`` (whether that is its own).  Words
    are separated by ASCII white space and compare with A-Z lower-cased.  A
    text with fewer words than a shingle is one shingle; a text without
    words, or NULL, is linked with nothing.  Rows that repeat a ``doc_id``
    are one document, described by the first of their texts in sort order.
    An empty table returns no rows.
    """
    sketched = stored(
        docs.select("doc_id", "text").mapInPandas(
            lambda rows: _sketches(rows, how), "doc_id long, n_shingles long, set_hash long, registers binary"
        ),
        "sketches",
    )
    # Documents with equal sets are one text from here on.
    equal = sketched.filter("n_shingles > 0").groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("text_id"))
    equal = stored(equal, "equal-sets")
    texts = sketched.join(
        equal.select(F.col("text_id").alias("doc_id"), "n_shingles", "set_hash"), ["doc_id", "n_shingles", "set_hash"], "left_semi"
    ).dropDuplicates(["doc_id"])
    texts = stored(texts.select("doc_id", "n_shingles", "registers"), "distinct-sketches")

    # The nearest neighbours join most of a large group; the further ones, and
    # at last all documents of a bucket, are then only compared across the
    # groups found so far.
    searches: list[Callable[[DataFrame], DataFrame]] = [
        lambda rows: _links(docs, rows, _near_pairs(rows, how, 0, 1), how),
        lambda rows: _links(docs, rows, _near_pairs(rows, how, 1, how.neighbours), how),
        lambda rows: _all_links(docs, rows, how),
    ]
    groups = texts.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component")).limit(0)
    for search in searches:
        grouped = texts.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        found = search(grouped)
        edges = found.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("link"))
        groups = connected_components(edges.union(groups.select("node", F.col("component").alias("link"))))
    member = (
        equal.join(groups, equal["text_id"] == groups["node"], "left")
        .select("n_shingles", "set_hash", F.coalesce("component", "text_id").alias("component_id"))
    )
    member = stored(member, "set-components")
    out = sketched.join(member, ["n_shingles", "set_hash"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))
