"""Tables addressed by name in the session's catalog.

A named table is external: its files lie in the shared folder, a new write
goes to a fresh path, and one catalog change points the name there.  Readers
see either the old content or the new one, and any SQL client of the catalog
can read it.  Superseded files stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.session import new_path
from storepulse.sources.schemas import SCHEMAS
from storepulse.sources.tables import Sources, check_schema, table_path


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def point_to(spark: SparkSession, name: str, path: str, schema) -> None:
    """Make ``name`` (``database.table``) stand for the Parquet files at
    ``path``."""
    database, _, _ = name.rpartition(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    if spark.catalog.tableExists(name):
        shape = lambda fields: [(f.name, f.dataType) for f in fields]
        if shape(spark.table(name).schema) == shape(schema):
            spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{path}'")
            return
        spark.sql(f"DROP TABLE {_quoted(name)}")  # an external table's files stay
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def replace_named(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the new content of table ``name`` and read it back."""
    spark = df.sparkSession
    path = new_path(spark, name.replace(".", "-"))
    df.write.parquet(path)
    point_to(spark, name, path, df.schema)
    return spark.table(name)


def register_folder(spark: SparkSession, data_dir: str, database: str) -> None:
    """Give the five input tables in a folder names in ``database``."""
    for table in ("nps_responses", "sales_transactions", "customer_profile", "dim_store", "reason_mapping"):
        point_to(spark, f"{database}.{table}", table_path(data_dir, table), SCHEMAS[table])


def named_sources(spark: SparkSession, database: str) -> Sources:
    """The pipeline's inputs, read by name from ``database``."""

    def table(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        check_schema(df.schema, SCHEMAS[name], f"{database}.{name}")
        return df

    return Sources(
        responses=table("nps_responses"), transactions=table("sales_transactions"), profiles=table("customer_profile"),
        stores=table("dim_store"), mapping=table("reason_mapping"),
    )
