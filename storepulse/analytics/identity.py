"""Customer identity clusters: accounts connected through shared tax ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.components import connected_components

# Tax ids made only of zeros are till placeholders and link nothing.
PLACEHOLDER_TAX_ID = r"^0+$"


def _links(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = None
    for c in columns:
        part = df.select(F.col("customer_id").alias("node"), F.col(c).alias("link"))
        pairs = part if pairs is None else pairs.unionByName(part)
    return pairs.filter(F.col("node").isNotNull() & F.col("link").isNotNull() & ~F.col("link").rlike(PLACEHOLDER_TAX_ID))


def identity_edges(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """(account, tax id) links from order lines and profiles."""
    line_ids = ["customer_cpf", "customer_cnpj", "exclusive_physical.customer_cpf_ame", "exclusive_physical.employee_cpf"]
    return _links(transactions, line_ids).unionByName(_links(profiles, ["customer_cpf", "customer_cnpj"])).distinct()


def customer_identity_clusters(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per account: its cluster (smallest account id), the number of
    accounts in it and the number of distinct tax ids linking it."""
    edges = identity_edges(transactions, profiles)
    nodes = (
        transactions.select(F.col("customer_id").alias("node"))
        .unionByName(profiles.select(F.col("customer_id").alias("node")))
        .filter(F.col("node").isNotNull())
        .distinct()
    )
    labels = connected_components(edges, nodes)
    sizes = labels.groupBy("component").agg(F.count("*").alias("cluster_size"))
    tax_ids = (
        edges.join(labels, "node").select("component", "link").distinct()
        .groupBy("component").agg(F.count("*").alias("tax_ids"))
    )
    out = labels.join(sizes, "component").join(tax_ids, "component", "left")
    return out.select(
        F.col("node").alias("customer_id"),
        F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"),
        F.coalesce("tax_ids", F.lit(0)).cast("bigint").alias("tax_ids"),
    )
