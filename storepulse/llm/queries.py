"""One job per operator over the tables in a folder, as ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import decontaminate, exact_dedup, html_text, language_id, lm_score, mixing, near_dedup, pii, substring_dedup, toxicity, warc
from storepulse.llm.marks import join_few


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_dedup.near_duplicates(documents(spark, data_dir), near_dedup.NearDuplicates(shingle_words=3, percent=85))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the same text, checked against a new digest index."""
    docs = documents(spark, data_dir)
    return exact_dedup.deduplicate(docs, exact_dedup.new_index(spark, exact_dedup.buckets_for(docs)))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read the archives back and list the records."""
    index = warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mixture takes, and when."""
    mixed = mixing.mix(documents(spark, data_dir))
    return mixed.withColumn("first_position", F.get("copies.position", F.lit(0))).drop("copies").orderBy("first_position", "doc_id")


def held_out() -> Column:
    """Whether a document is in the fifth that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by models that saw four fifths of them."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang").withColumn("held_out", held_out())
    models = language_id.learn(docs.filter("NOT held_out"))
    return language_id.identify(docs.select("doc_id", "text", "held_out"), models).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontaminate.contaminated(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that occur more than once."""
    return substring_dedup.remove_repeats(documents(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like those labelled as good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1 AND toxic = 0")
    return lm_score.score(documents(spark, data_dir), target=labels.select("doc_id"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = documents(spark, data_dir)
    return pii.find(docs, pii.learn(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, by a model that saw the labels of
    three quarters of them."""
    quarter = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = documents(spark, data_dir).select("doc_id", "text").withColumn("held_out", quarter == 2)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    known = join_few(docs.filter("NOT held_out"), labels, "doc_id")
    rated = toxicity.score(docs, toxicity.learn(known), ("doc_id", "held_out"))
    return rated.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
