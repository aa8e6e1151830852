"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight that changes over the course of training.  The
integral of that schedule is the source's total demand in words; a document
copy that starts at a given point of its source's word stream is placed at
the time when the cumulative demand reaches that point.  Sorting all copies
by that time gives the order in which they are trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from storepulse.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class Curriculum:
    """``weights`` apply to the sources in code-point order (NULL last),
    repeating.  ``slopes`` (same order, each between -1 and 1) say how a
    source's weight changes: it starts at ``1 - slope`` times its mean and
    ends at ``1 + slope`` times.  No document is used more than
    ``max_repeats`` times.  ``bucket_docs`` is the mean number of documents
    whose running total one task computes."""

    weights: tuple[float, ...] = (5, 2, 1)
    slopes: tuple[float, ...] = (0.5, 0.0, -0.5)
    max_repeats: int = 3
    bucket_docs: int = 1000


def targets(sizes: dict[str | None, int], plan: Curriculum) -> dict[str | None, float]:
    """Words to take from each source.

    The targets add up to all words.  A source is never asked for more than
    ``max_repeats`` times its size; what it can't give is shared among the
    others by weight, until no source is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: plan.weights[i % len(plan.weights)] for i, s in enumerate(order)}
    limit = {s: float(plan.max_repeats * n) for s, n in sizes.items()}
    out: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), list(order)
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * unit > limit[s]]
        if not full:
            return out | {s: weight[s] * unit for s in open_sources}
        for s in full:
            out[s] = limit[s]
            left -= limit[s]
            open_sources.remove(s)
    return out


def time_of(share: Column, slope: Column) -> Column:
    """When (0 to 1) a source has given ``share`` of its total.

    The cumulative demand of a weight rising linearly from ``1 - slope`` to
    ``1 + slope`` is ``(1 - slope) t + slope t^2``; this is its inverse."""
    start = 1 - slope
    return F.when(slope == 0, share).otherwise(
        2 * share / (start + F.sqrt(start * start + 4 * slope * share))
    )


def mix(docs: DataFrame, plan: Curriculum = Curriculum()) -> DataFrame:
    """How often and when each document of ``docs`` (``doc_id``, ``text``,
    ``source``) is used.

    Returns one row per input row: ``doc_id``, ``size`` (words, 0 for NULL),
    ``source_size``, ``target`` (its source's), ``taken`` (words used, all
    copies) and ``copies``, an array of ``(copy, position, words)`` with the
    training position between 0 and 1.  Within a source, documents follow a
    fixed pseudo-random order; the copy in which the source's target is
    reached ends there, so taken words add up to the target to the word.
    Documents without words are never taken.  An empty table returns no rows.

    A source's running total is computed in buckets of documents, so a
    source that holds most rows is spread over many tasks.  The driver sees
    one row per source.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id").alias("draw")
        ),
        "document-sizes",
    )
    per_source = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    sizes = {r.source: r["size"] for r in per_source}
    buckets = max(1, sum(r.docs for r in per_source) // plan.bucket_docs)
    wanted = targets(sizes, plan)
    rank = {s: i for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    sources = spark.createDataFrame(
        [(s, sizes[s], wanted[s], float(plan.slopes[rank[s] % len(plan.slopes)])) for s in sizes],
        "_source string, source_size long, target double, slope double",
    )
    bucketed = sized.withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    before = (
        bucketed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("words"))
        .select(
            F.col("source").alias("_bucket_source"),
            F.col("bucket").alias("_bucket"),
            (F.sum("words").over(W.partitionBy("source").orderBy("bucket")) - F.col("words")).alias("before"),
        )
    )
    running = F.sum("size").over(W.partitionBy("source", "bucket").orderBy("draw", "doc_id").rowsBetween(W.unboundedPreceding, 0))
    placed = (
        bucketed.withColumn("within", running - F.col("size"))
        .join(before, F.col("source").eqNullSafe(F.col("_bucket_source")) & (F.col("bucket") == F.col("_bucket")))
        .join(F.broadcast(sources) if len(sizes) <= 100_000 else sources, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("start", F.col("before") + F.col("within"))
    )
    demand = F.round("target").cast("long")

    def copy(number: Column) -> Column:
        start = F.col("start") + number * F.col("source_size")
        return F.struct(
            number.alias("copy"),
            time_of(start / F.greatest(demand, F.lit(1)), F.col("slope")).alias("position"),
            F.greatest(F.lit(0), F.least(F.col("size"), demand - start)).alias("words"),
        )

    copies = F.filter(F.array(*[copy(F.lit(i)) for i in range(plan.max_repeats)]), lambda c: c["words"] > 0)
    return placed.select("doc_id", "size", "source_size", "target", copies.alias("copies")).select(
        "doc_id", "size", "source_size", "target", F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"]).alias("taken"), "copies"
    )


def in_training_order(docs: DataFrame, plan: Curriculum = Curriculum()) -> DataFrame:
    """``docs`` as they are trained on: one row per copy taken, range-sorted
    by ``training_position``, a column that is added (or replaced) so that the
    order can be restored from files.  The copy that reaches its source's
    target is cut after its last word taken (``n_chars`` follows, if there
    is such a column)."""
    chosen = mix(docs, plan).filter("taken > 0").select(F.col("doc_id").alias("_id"), "size", F.explode("copies").alias("_c"))
    chosen = chosen.select("_id", F.col("_c.position").alias("_position"), F.col("_c.copy").alias("_copy"), F.col("_c.words").alias("_words"), (F.col("_c.words") < F.col("size")).alias("_cut"))
    chosen = chosen.dropDuplicates(["_id", "_copy"])  # rows that repeat an id share its copies
    ordered = docs.join(chosen, docs["doc_id"] == chosen["_id"]).orderBy("_position", "_id", "_copy")
    text = F.when(F.col("_cut"), F.array_join(F.slice(F.split("text", WORD_END), F.lit(1), F.col("_words").cast("int")), "")).otherwise(F.col("text"))
    changed = {"text": text, "n_chars": F.when(F.col("_cut"), F.char_length(text)).otherwise(F.col("n_chars")).alias("n_chars") if "n_chars" in docs.columns else None}
    kept = [c for c in docs.columns if c != "training_position"]
    return ordered.select(*[changed[c].cast(docs.schema[c].dataType).alias(c) if changed.get(c) is not None else docs[c] for c in kept], F.col("_position").alias("training_position"))
