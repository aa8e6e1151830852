"""Exact deduplication against a persistent digest index.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by the text's SHA-256.  A batch of documents is first reduced to one
row per digest, then compared with the index by a sort-merge anti-join that
reads the index bucket by bucket without shuffling it, and what is new is
appended.  Only DataFrame operations are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.session import new_path, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class DigestIndex:
    """A digest table under ``path``, known to the session as ``name``.

    The files outlive the session: opening the same path again finds every
    digest added before.  ``buckets`` is fixed when the index is created;
    choose it so that a bucket of the final index fits a task.
    """

    name: str
    path: str
    buckets: int = 64

    def open(self, spark: SparkSession) -> DataFrame:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{self.name}` (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
        )
        return spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        rows.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.name)


def buckets_for(docs: DataFrame, growth: int = 4) -> int:
    """Buckets for an index that will hold ``growth`` times the rows of
    ``docs``, some five million digests (360 MB) in each."""
    return max(64, docs.count() * growth // 5_000_000)


def new_index(spark: SparkSession, buckets: int = 64) -> DigestIndex:
    """An empty index in the shared folder."""
    path = new_path(spark, "digest-index")
    return DigestIndex(path.rsplit("/", 1)[1].replace("-", "_"), path, buckets)


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text without ASCII white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Which document of ``docs`` (``doc_id``, ``text``) stays for each text.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``
    (rows of this batch with the same text), ``kept``, ``text_sha256``.
    Texts that differ only in ASCII white space are equal; a NULL text
    counts as empty.  Of equal texts new to the index, the longest original
    stays, then the smallest ``doc_id``; a text that the index already holds
    keeps its earlier document.  Rows that repeat a ``doc_id`` with the same
    text share its decision.  An empty table returns no rows.

    The documents of a very frequent text are only counted map-side; the
    final lookup joins two stored tables, whose large partitions adaptive
    execution splits.
    """
    spark = docs.sparkSession
    known = index.open(spark)
    keyed = stored(
        docs.select(
            "doc_id",
            text_digest(F.col("text")).alias("digest"),
            F.char_length(F.coalesce("text", F.lit(""))).alias("length"),
        ),
        "digests",
    )
    groups = stored(
        keyed.groupBy("digest").agg(
            F.min(F.struct((-F.col("length")).alias("shorter"), "doc_id")).alias("best"), F.count("*").alias("group_size")
        ),
        "digest-groups",
    )
    index.append(
        groups.join(known.hint("merge"), "digest", "left_anti").select("digest", F.col("best.doc_id").alias("keep_id"))
    )
    decided = stored(groups.join(index.open(spark).hint("merge"), "digest").select("digest", "keep_id", "group_size"), "kept")
    return keyed.join(decided, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
