"""Output tables replaced atomically, built only from Spark writes.

Each write of a table goes to a fresh run folder; a one-row commit record
is written only after the data write has succeeded.  Readers take the
newest committed run, so they never see a half-written table or a mix of
two runs, and a run that stops part-way leaves nothing visible.  Nothing is
deleted: superseded runs stay until an operator archives them.

Layout under the store root::

    <table>/data/run=<run_id>/part-*.parquet
    <table>/commits/run=<run_id>/part-*.json    (table, run_id, row_count)
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def new_run_id() -> str:
    """Sortable, unique id of one write."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:12]


def _table_root(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def replace_table(
    spark: SparkSession, df: DataFrame, root: str, table: str, run_id: str | None = None, partition_by: str | None = None
) -> int:
    """Write ``df`` as the new content of ``table``; return its row count.

    ``partition_by`` lays the files out by that column so readers filtering
    on it skip the other folders.  The row count is read back from the
    written files, so it is what readers will see.
    """
    run_id = run_id or new_run_id()
    data_path = f"{_table_root(root, table)}/data/run={run_id}"
    writer = (df.hint("rebalance", partition_by) if partition_by else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(data_path)
    rows = spark.read.schema(df.schema).parquet(data_path).count()  # an empty partitioned table has no file to infer from
    record = spark.createDataFrame([(table, run_id, rows, df.schema.json())], "table string, run_id string, row_count bigint, schema string")
    record.coalesce(1).write.mode("errorifexists").json(f"{_table_root(root, table)}/commits/run={run_id}")
    return rows


def write_uncommitted(df: DataFrame, root: str, table: str, run_id: str) -> str:
    """Write a run's data without publishing it; ``commit`` publishes it."""
    data_path = f"{_table_root(root, table)}/data/run={run_id}"
    df.write.mode("errorifexists").parquet(data_path)
    return data_path


def commit(spark: SparkSession, root: str, table: str, run_id: str, rows: int) -> None:
    record = spark.createDataFrame([(table, run_id, rows)], "table string, run_id string, row_count bigint")
    record.coalesce(1).write.mode("errorifexists").json(f"{_table_root(root, table)}/commits/run={run_id}")


def read_run(spark: SparkSession, root: str, table: str, run_id: str) -> DataFrame:
    return spark.read.parquet(f"{_table_root(root, table)}/data/run={run_id}")


def latest_run(spark: SparkSession, root: str, table: str, before: str | None = None) -> str | None:
    """Id of the newest committed run, or of the newest one that sorts before
    ``before``."""
    try:
        commits = spark.read.schema("table string, run_id string, row_count bigint").json(
            f"{_table_root(root, table)}/commits/*/*.json"
        )
        if before is not None:
            commits = commits.filter(F.col("run_id") < before)
        row = commits.agg(F.max("run_id").alias("run_id")).first()
    except AnalysisException:
        return None
    return row["run_id"] if row else None


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The newest committed content of ``table``."""
    run_id = latest_run(spark, root, table)
    if run_id is None:
        raise FileNotFoundError(f"no committed run of {table} under {root}")
    record = spark.read.schema("schema string").json(f"{_table_root(root, table)}/commits/run={run_id}").first()
    reader = spark.read.schema(StructType.fromJson(json.loads(record["schema"]))) if record["schema"] else spark.read
    return reader.parquet(f"{_table_root(root, table)}/data/run={run_id}")


def committed_runs(spark: SparkSession, root: str, table: str, non_empty: bool = False) -> list[str]:
    """Ids of every committed write of ``table``, oldest first.

    Commit records are one small row per write, so listing them on the
    driver is bounded by the number of writes, not by the data.
    """
    try:
        commits = spark.read.schema("table string, run_id string, row_count bigint").json(
            f"{_table_root(root, table)}/commits/*/*.json"
        )
        if non_empty:
            commits = commits.filter(F.col("row_count") > 0)
        return sorted(r["run_id"] for r in commits.select("run_id").distinct().collect())
    except AnalysisException:
        return []


def append_increment(
    spark: SparkSession, df: DataFrame, root: str, table: str, partition_by: str | None = None, run_id: str | None = None
) -> int:
    """Add ``df`` as a new committed increment of an append-only table."""
    run_id = run_id or new_run_id()
    data_path = f"{_table_root(root, table)}/data/run={run_id}"
    if partition_by:
        # Let adaptive execution size the files per partition value and split
        # a value that holds a large share of the rows.
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(data_path)
    try:
        rows = spark.read.schema(df.schema).parquet(data_path).count()  # an empty partitioned table has no file to infer from
    except AnalysisException:
        rows = 0  # an empty write leaves no data files
    record = spark.createDataFrame([(table, run_id, rows, df.schema.json())], "table string, run_id string, row_count bigint, schema string")
    record.coalesce(1).write.mode("errorifexists").json(f"{_table_root(root, table)}/commits/run={run_id}")
    return rows


def read_increments(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """Every committed increment of an append-only table, as one DataFrame.

    Increments whose commit record is missing (a write that stopped
    part-way) are left out.  Partition columns of the increments stay
    available for pruning.
    """
    runs = committed_runs(spark, root, table, non_empty=True)
    if not runs:
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", f"{_table_root(root, table)}/data").parquet(
        *[f"{_table_root(root, table)}/data/run={r}" for r in runs]
    )
    return df.drop("run")
