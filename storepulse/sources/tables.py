"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storepulse.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """The stored columns or types differ from the declared schema."""


def _field_map(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in schema.fields}


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise unless every declared column is present with its declared type."""
    have = _field_map(actual)
    problems = []
    for name, dtype in _field_map(declared).items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != dtype:
            problems.append(f"{name} is {have[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_CHECKED: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and enforce its declared schema.

    Only the Parquet footers are consulted for the check, once per path and
    application; the scan itself stays lazy, so later projections and
    filters still reach the reader.
    """
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    key = (spark.sparkContext.applicationId, path)
    if key not in _CHECKED:
        check_schema(spark.read.parquet(path).schema, declared, path)
        _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


@dataclasses.dataclass(frozen=True)
class Sources:
    """The five inputs of the pipeline as lazy DataFrames."""

    responses: DataFrame
    transactions: DataFrame
    profiles: DataFrame
    stores: DataFrame
    mapping: DataFrame


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(
        responses=read_table(spark, data_dir, "nps_responses"),
        transactions=read_table(spark, data_dir, "sales_transactions"),
        profiles=read_table(spark, data_dir, "customer_profile"),
        stores=read_table(spark, data_dir, "dim_store"),
        mapping=read_table(spark, data_dir, "reason_mapping"),
    )
