"""Reason-text similarity: mapping suggestions and clusters of wording.

Texts are compared by their sets of character trigrams.  Neither job forms
all pairs of texts: suggestions join on shared trigrams against the small
set of standard labels, and clusters compare texts that share one of
their rarest trigrams.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.config import DEFAULT, NpsConfig
from storepulse.functions.text import normalize_reason
from storepulse.operators.components import connected_components
from storepulse.operators.joins import has_at_most
from storepulse.session import stored


def trigrams(text: Column) -> Column:
    """Distinct substrings of three code points; a shorter text is its own gram."""
    n = F.length(text)
    grams = F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(text, i, 3))
    return F.when(n < 3, F.array(text)).otherwise(F.array_distinct(grams))


def standard_labels(mapping: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    sheet = mapping.filter((F.col("channel") == F.lit(config.channel)) & F.col("new_reason").isNotNull())
    return sheet.select(normalize_reason("new_reason").alias("label")).distinct()


def suggest_reason_mapping(unmapped: DataFrame, mapping: DataFrame, config: NpsConfig = DEFAULT) -> DataFrame:
    """For each unmapped reason text, the most similar standard label.

    Similarity is the Jaccard index of trigram sets; ties go to the smallest
    label, and a text sharing no trigram with any label gets the smallest
    label with similarity 0.
    """
    texts = unmapped.select("reason_norm").filter(F.col("reason_norm") != "").distinct()
    labels = standard_labels(mapping, config)
    label_grams = labels.select("label", trigrams(F.col("label")).alias("_g")).select(
        "label", F.size("_g").alias("_lsize"), F.explode("_g").alias("gram")
    )
    if has_at_most(mapping, config.broadcast_max_rows):
        label_grams = F.broadcast(label_grams)
    text_grams = texts.select("reason_norm", trigrams(F.col("reason_norm")).alias("_g")).select(
        "reason_norm", F.size("_g").alias("_tsize"), F.explode("_g").alias("gram")
    )
    shared = text_grams.join(label_grams, "gram").groupBy("reason_norm", "label", "_tsize", "_lsize").agg(
        F.count("*").alias("_common")
    )
    scored = shared.withColumn(
        "similarity", F.col("_common") / (F.col("_tsize") + F.col("_lsize") - F.col("_common")).cast("double")
    )
    w = Window.partitionBy("reason_norm").orderBy(F.col("similarity").desc(), F.col("label").asc())
    best = scored.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    # Labels are a bounded, checked-small set; their minimum is one value.
    smallest = labels.agg(F.min("label")).first()[0]
    joined = texts.join(best.select("reason_norm", "label", "similarity"), "reason_norm", "left")
    return joined.select(
        "reason_norm",
        F.coalesce(F.col("label"), F.lit(smallest)).alias("suggested"),
        F.coalesce(F.col("similarity"), F.lit(0.0)).alias("similarity"),
    )


# Texts are linked when their trigram sets have at least this Jaccard index.
SIMILAR_PERCENT = 60


# Texts on one side of a comparison; 2,000 by 2,000 counts take 16 MB.
BLOCK = 2000


def _trigram_codes(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the text, trigram as a number) for what ``trigrams`` returns,
    repeated trigrams included."""
    size = np.array([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), size)
    place = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64) + 1
    padded, code = np.append(points, [0, 0]), points
    for step in (1, 2):
        code = code << 21 | np.where(place + step < size[text], padded[step : step + len(points)], 0)
    starts = place < np.maximum(size - 2, 1)[text]
    return text[starts], code[starts]


def _linked_texts(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare the texts of block ``low`` with those of block ``high``; texts
    that links join get the smallest of them as ``link``."""
    rows = rows.sort_values("reason_norm", ignore_index=True)
    texts = rows["reason_norm"].to_numpy()
    left, right = (np.flatnonzero(rows["block"] == rows[side]) for side in ("low", "high"))
    text, code = _trigram_codes(texts)
    column = np.unique(code, return_inverse=True)[1]
    common, size = np.zeros((len(left), len(right)), np.float32), np.zeros(len(texts), np.float32)
    for first in range(0, column.max() + 1, 1024):
        here = (column >= first) & (column < first + 1024)
        marks = np.zeros((len(texts), min(1024, column.max() + 1 - first)), np.float32)
        marks[text[here], column[here] - first] = 1
        common += marks[left] @ marks[right].T
        size += marks.sum(axis=1)
    a, b = np.nonzero(100 * common >= SIMILAR_PERCENT * (size[left][:, None] + size[right] - common))
    a, b = left[a], right[b]
    label = np.arange(len(texts))
    while True:
        smaller = label.copy()
        np.minimum.at(smaller, a, label[b])
        np.minimum.at(smaller, b, label[a])
        smaller = smaller[smaller]
        if (smaller == label).all():
            break
        label = smaller
    joined = np.bincount(label)[label] > 1
    return pd.DataFrame({"node": texts[joined], "link": texts[label[joined]]})


def reason_text_clusters(unmapped: DataFrame) -> DataFrame:
    """Group unmapped reason texts with similar wording.

    Two texts are linked when their trigram sets have a Jaccard index of 0.6
    or more; clusters are what links join.  Of two such texts with ``n``
    trigrams each, fewer than ``0.4 n + 1`` are missing in the other, so they
    share one of that many first trigrams in any common order.  With the
    rarest first, few other texts share them.  ``cluster_id`` is the smallest
    text of the cluster; volumes add up the texts' eligible-answer rows.

    Texts made of few different words share even their rarest trigrams with
    many others.  The texts of a trigram are therefore cut into blocks, and
    each task compares two blocks by one matrix product.  It returns a row
    for each text that has a link, not for each link.
    """
    texts = stored(unmapped.groupBy("reason_norm").agg(F.sum("rows").alias("rows")).filter(F.col("reason_norm") != ""), "reason-texts")
    grams = stored(texts.select("reason_norm", F.explode(trigrams(F.col("reason_norm"))).alias("gram")), "reason-grams")
    ranked = grams.join(grams.groupBy("gram").agg(F.count("*").alias("uses")), "gram").groupBy("reason_norm").agg(
        F.array_sort(F.collect_list(F.struct("uses", "gram"))).alias("ranked")
    )
    size = F.size("ranked")
    first = F.slice("ranked", 1, size - F.ceil(size * SIMILAR_PERCENT / 100).cast("int") + 1)
    buckets = stored(ranked.select("reason_norm", F.explode(first["gram"]).alias("gram")), "reason-buckets")

    blocks = buckets.groupBy("gram").agg(F.count("*").alias("texts")).filter("texts > 1").select(
        "gram", F.ceil(F.col("texts") / BLOCK).cast("int").alias("blocks")
    )
    placed = buckets.join(blocks, "gram").withColumn("block", F.pmod(F.xxhash64("reason_norm"), "blocks").cast("int"))
    compared = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "gram", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "reason_norm"
    )
    links = compared.groupBy("gram", "low", "high").applyInPandas(_linked_texts, "node string, link string")
    labels = connected_components(links, texts.select(F.col("reason_norm").alias("node")))
    clustered = texts.join(labels.withColumnRenamed("node", "reason_norm"), "reason_norm")
    totals = clustered.groupBy("component").agg(
        F.count("*").cast("bigint").alias("cluster_size"), F.sum("rows").cast("bigint").alias("cluster_rows")
    )
    return clustered.join(totals, "component").select(
        F.col("component").alias("cluster_id"), "reason_norm", F.col("rows").cast("bigint").alias("rows"), "cluster_size", "cluster_rows"
    )
