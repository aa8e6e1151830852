"""Landing raw survey-answer files into the typed response table.

Files whose columns or types differ from the declared schema are rejected
as a whole.  Rows breaking a validity rule go to a quarantine table with the
rule; valid rows are deduplicated (all twelve columns, NULLs equal) and only
rows not landed before are appended, so re-ingesting the same files adds
nothing.

Identical rows share ``received_at``, so the landed table is partitioned by
its date and each ingestion compares new rows only with the landed
partitions of the dates it brings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.sources import store
from storepulse.sources.schemas import NPS_RESPONSES
from storepulse.sources.tables import check_schema

LANDED_TABLE = "nps_responses_landed"
QUARANTINE_TABLE = "nps_responses_quarantine"
PARTITION = "received_date"
LANDED_SCHEMA = T.StructType([*NPS_RESPONSES.fields, T.StructField(PARTITION, T.DateType())])
QUARANTINE_SCHEMA = T.StructType([*NPS_RESPONSES.fields, T.StructField("rule", T.StringType())])

def rules() -> list[tuple[str, Column]]:
    """Validity rules in the order they are checked; a row reports the first
    it breaks."""
    return [
        ("null_id", F.col("id").isNull()),
        ("null_received_at", F.col("received_at").isNull()),
        ("score_out_of_range", F.col("score").isNotNull() & ~F.col("score").between(0, 10)),
    ]


def broken_rule() -> Column:
    expr = F.lit(None).cast("string")
    for name, cond in reversed(rules()):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read answer files, rejecting them unless they match the schema exactly."""
    found = spark.read.parquet(path).schema
    check_schema(found, NPS_RESPONSES, path)
    extra = set(found.fieldNames()) - set(NPS_RESPONSES.fieldNames())
    if extra:
        from storepulse.sources.tables import SchemaMismatch

        raise SchemaMismatch(f"{path}: unexpected columns {sorted(extra)}")
    return spark.read.schema(NPS_RESPONSES).parquet(path)


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in NPS_RESPONSES.fieldNames()])


def ingest(spark: SparkSession, path: str, root: str) -> dict[str, int]:
    """Land the files at ``path`` into the tables under ``root``.

    Returns the number of rows newly landed and newly quarantined.
    """
    raw = read_raw(spark, path).withColumn("_rule", broken_rule())
    columns = NPS_RESPONSES.fieldNames()
    valid = raw.filter(F.col("_rule").isNull()).select(*columns).distinct().withColumn(PARTITION, F.to_date("received_at"))
    invalid = raw.filter(F.col("_rule").isNotNull()).select(*columns, F.col("_rule").alias("rule")).distinct()

    landed_schema = LANDED_SCHEMA
    landed = store.read_increments(spark, root, LANDED_TABLE, landed_schema)
    # Only the landed partitions of the incoming dates can hold copies.
    dates = [r[0] for r in valid.select(PARTITION).distinct().collect()]
    candidates = landed.filter(F.col(PARTITION).isin(dates))
    new_rows = valid.join(candidates, _same_row(valid, candidates), "left_anti")

    quarantined = store.read_increments(spark, root, QUARANTINE_TABLE, QUARANTINE_SCHEMA)
    q_same = reduce(lambda a, b: a & b, [invalid[c].eqNullSafe(quarantined[c]) for c in [*columns, "rule"]])
    new_invalid = invalid.join(quarantined, q_same, "left_anti")

    return {
        LANDED_TABLE: store.append_increment(spark, new_rows, root, LANDED_TABLE, partition_by=PARTITION),
        QUARANTINE_TABLE: store.append_increment(spark, new_invalid, root, QUARANTINE_TABLE),
    }


def landed_responses(spark: SparkSession, root: str) -> DataFrame:
    """The landed response table with the twelve declared columns."""
    return store.read_increments(spark, root, LANDED_TABLE, LANDED_SCHEMA).select(*NPS_RESPONSES.fieldNames())


def quarantined_responses(spark: SparkSession, root: str) -> DataFrame:
    return store.read_increments(spark, root, QUARANTINE_TABLE, QUARANTINE_SCHEMA)
