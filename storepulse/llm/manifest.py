"""Merkle manifest of a dataset: one root digest that every document can be
checked against with a short proof.

Per language, documents in order of ``doc_id`` are the leaves of a tree in
which every node is the SHA-256 of up to eight nodes below it; the languages'
roots are the leaves of a last tree in turn.  The leaves are cut into aligned
blocks.  A block hashes its own subtree; then blocks exchange roots like a
butterfly: in every round, eight blocks that hold the same place in eight
neighbouring subtrees meet, and each of them hashes their common ancestor for
itself.  After the last round every block knows the root and the siblings on
its own way up, so nothing has to be sent down again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.numbering import numbered
from storepulse.session import stored

FANOUT = 8
BLOCK_LEVELS = 4  # a block holds up to 8^4 leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest() -> Column:
    """Digest of a document's row: every field is written as its length in
    bytes and its value, so that fields can't run into each other."""
    value = lambda c: F.col(c).cast("string")
    parts = [F.coalesce(F.concat(F.octet_length(value(c)).cast("string"), F.lit(":"), value(c)), F.lit("-")) for c in FIELDS]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _levels(digests: list[str], leaves: int, block_levels: int) -> list[list[str]]:
    """All levels of a block's subtree; ``leaves`` is the size of the whole
    tree, which may end below the block's full height."""
    levels = [digests]
    while leaves > 1 and len(levels) <= block_levels:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
        leaves = -(-leaves // FANOUT)
    return levels


def _exchange(blocks: DataFrame) -> DataFrame:
    """Roots and ways up for blocks (``tree``, ``block``, ``blocks``,
    ``root``): adds ``left`` and ``right``, the digests beside the block's
    ancestors from below, and turns ``root`` into the tree's."""
    none = F.array().cast("array<string>")
    state = stored(blocks.select("*", none.alias("left"), none.alias("right")), "block-roots")
    most, size = state.agg(F.max("blocks")).first()[0] or 0, 1
    while size < most:
        subtree, seat = F.floor(F.col("block") / size), F.col("block") % size
        # The last subtree can have fewer blocks than seats: they take the
        # empty seats as well, unless no full subtree waits for them.
        present = F.least(F.lit(size), F.col("blocks") - subtree * size)
        waiting = (present < size) & (subtree % FANOUT > 0)
        seats = F.when(waiting, F.sequence(seat, F.lit(size - 1).cast("long"), present)).otherwise(F.array(seat))
        sent = state.withColumns({"subtree": subtree, "own": seat}).withColumn("seat", F.explode(seats))
        met = sent.groupBy("tree", F.floor(F.col("subtree") / FANOUT).alias("above"), "seat").agg(
            F.sort_array(F.collect_list(F.struct("subtree", (F.col("seat") == F.col("own")).alias("home"), "block", "blocks", "root", "left", "right"))).alias("run")
        )
        roots = F.col("run.root")
        risen = met.select("tree", F.array_join(roots, "").alias("all"), roots.alias("roots"), F.posexplode("run").alias("place", "one")).filter("one.home")
        beside = lambda side, part: F.when(F.col("one.blocks") > size, F.concat(F.col(f"one.{side}"), F.array(F.array_join(part, "")))).otherwise(F.col(f"one.{side}"))
        state = risen.select(
            "tree", "one.block", "one.blocks",
            F.when(F.col("one.blocks") > size, F.sha2(F.col("all").cast("binary"), 256)).otherwise(F.col("one.root")).alias("root"),
            beside("left", F.slice("roots", F.lit(1), F.col("place"))).alias("left"),
            beside("right", F.slice("roots", F.col("place") + 2, F.lit(FANOUT))).alias("right"),
        )
        size *= FANOUT
    return state


def _grow(leaves: DataFrame, order: list[str], block_levels: int) -> tuple[DataFrame, DataFrame]:
    """Leaves (``tree``, ``leaf``, ...) with their places, and their blocks
    with root and way up."""
    size = FANOUT**block_levels
    placed = numbered(leaves, "tree", order).withColumn("block", F.floor(F.col("position") / size))

    def root(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        total = rows["group_rows"][0].as_py()
        top = _levels(rows["leaf"].to_pylist(), total, block_levels)[-1]
        return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "blocks": [-(-total // size)], "root": top})

    compact = placed.select("tree", "block", "position", "group_rows", "leaf")
    return placed, _exchange(compact.groupBy("tree", "block").applyInArrow(root, "tree string, block long, blocks long, root string"))


def _proofs(placed: DataFrame, blocks: DataFrame, block_levels: int) -> DataFrame:
    """Every leaf with the digests left and right of its way to the root."""

    def climb(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        levels = _levels(rows["leaf"].to_pylist(), rows["group_rows"][0].as_py(), block_levels)[:-1]
        left, right = [], []
        for i in range(len(rows)):
            before, after = [], []
            for level in levels:
                run = i - i % FANOUT
                before.append("".join(level[run:i]))
                after.append("".join(level[i + 1 : run + FANOUT]))
                i //= FANOUT
            left.append(before + above["left"][0].as_py())
            right.append(after + above["right"][0].as_py())
        strings = pa.list_(pa.string())
        out = rows.select(names).append_column("left", pa.array(left, strings)).append_column("right", pa.array(right, strings))
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array(above[name].to_pylist() * len(rows), pa.string()))
        return out

    names = [c for c in placed.columns if c not in ("position", "group_rows", "block")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema if f.name in names)
    keys = ("tree", "block")
    return placed.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(climb, schema + ", left array<string>, right array<string>, subroot string, root string")


def prove(docs: DataFrame, received: DataFrame | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``docs`` (``doc_id``, ``source``, ``lang``,
    ``n_chars``, ``text``).

    Returns one row per document: ``doc_id``, ``leaf``, its language's
    ``subroot``, the dataset's ``root`` and its proof: arrays ``left`` and
    ``right`` of the digests beside its ancestors, from below.  With
    ``received``, a copy of the documents from elsewhere, there is also
    ``received_leaf``, the digest of the copy's row of that ``doc_id`` (NULL
    if missing; if there are several, the least digest).

    Languages count in bytewise order, NULL first.  NULL fields differ from
    empty ones.  Rows that repeat a ``doc_id`` are leaves of their own, in
    order of their digests.  An empty table has no rows and no root.  No
    task holds more than a block of leaves, however common a language is.
    """
    leaves = docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), leaf_digest().alias("leaf")
    )
    if received is not None:
        copies = received.select(F.col("doc_id").alias("_copy"), leaf_digest().alias("_leaf")).groupBy("_copy").agg(F.min("_leaf").alias("received_leaf"))
        leaves = leaves.join(copies, F.col("doc_id") == F.col("_copy"), "left").drop("_copy")
    placed, blocks = _grow(stored(leaves, "leaves"), ["doc_id", "leaf"], block_levels)
    blocks = stored(blocks, "ways-up")
    subroots = blocks.filter("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("lang"), F.col("root").alias("leaf"))
    languages, tops = _grow(subroots, ["lang"], block_levels)
    above = _proofs(languages, tops.withColumn("subroot", F.col("root")), block_levels).select(
        F.col("lang").alias("_lang"), F.col("left").alias("_left"), F.col("right").alias("_right"), F.col("root").alias("_root")
    )
    joined = blocks.join(above, F.col("tree") == F.col("_lang")).select(
        "tree", "block", F.concat("left", "_left").alias("left"), F.concat("right", "_right").alias("right"), F.col("root").alias("subroot"), F.col("_root").alias("root")
    )
    return _proofs(placed, joined, block_levels).drop("tree")


def folded(leaf: Column, left: Column, right: Column) -> Column:
    """The root that a leaf's digest leads to by a proof."""
    return F.aggregate(F.arrays_zip(left.alias("left"), right.alias("right")), leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]).cast("binary"), 256))


def verify(docs: DataFrame, received: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Whether the copy ``received`` of each document is the one in the
    manifest of ``docs``.

    Returns per document ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (digest of the proof's digests in order),
    ``folded_root`` (what the copy leads to) and ``verified``.  A document
    that is missing from ``received`` isn't verified.
    """
    proof = F.array_join(F.zip_with("left", "right", lambda before, after: F.concat(before, after)), "")
    root = folded(F.col("received_leaf"), F.col("left"), F.col("right"))
    return prove(docs, received, block_levels).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof.cast("binary"), 256).alias("proof_sha256"), root.alias("folded_root")
    ).withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
