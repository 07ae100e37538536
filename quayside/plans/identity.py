"""Linking lake and shop customer records that share an e-mail address or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import email_key, phone_key
from quayside.operators.graph import component_sizes, components_by_key
from quayside.sources.tables import read_table


def contact_nodes(dim: DataFrame, shop_customers: DataFrame) -> DataFrame:
    """(source, customer_id, label, email_key, phone_key) for every record of both tables."""
    def nodes(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.col("customer_id").cast("long").alias("customer_id"),
                         F.concat(F.lit(source + ":"), F.col("customer_id").cast("string")).alias("label"),
                         email_key("email").alias("email_key"), phone_key("phone").alias("phone_key"))
    return nodes(dim, "dim").unionByName(nodes(shop_customers, "shop"))


def identity_components(dim: DataFrame, shop_customers: DataFrame) -> DataFrame:
    """Each record with the smallest label of its linked group and the group's size."""
    nodes = contact_nodes(dim, shop_customers)
    # Exploded, so that each record is read, and its keys are worked out, once for both.
    memberships = nodes.select(F.col("label").alias("node"), F.explode(F.array(
        F.concat(F.lit("e:"), "email_key"), F.concat(F.lit("p:"), "phone_key"))).alias("key"))
    linked = components_by_key(memberships)
    assigned = (nodes.join(linked, nodes["label"] == linked["node"], "left")
                .select("source", "customer_id", F.coalesce("component", "label").alias("component")))
    return component_sizes(assigned).select("source", "customer_id", "component", "size")


def customer_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lake and shop customer records linked through shared e-mail or phone, with group and size."""
    return identity_components(read_table(spark, source_dir, "dim_customer"),
                               read_table(spark, source_dir, "shop_customers"))


_NODES_SQL = """
SELECT '{src}' AS source, customer_id, '{src}:' || CAST(customer_id AS VARCHAR) AS label,
       NULLIF(lower(trim(email)), '') AS ek,
       CASE WHEN length(n) >= 7 THEN n END AS pk
FROM (SELECT *, CASE WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) ELSE d END AS n
      FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM {table}))
"""

CUSTOMER_IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE nodes AS (
  {_NODES_SQL.format(src='dim', table='dim_customer')}
  UNION ALL
  {_NODES_SQL.format(src='shop', table='shop_customers')}),
edges AS (SELECT a.label AS s, b.label AS d FROM nodes a JOIN nodes b ON a.ek = b.ek
          UNION SELECT a.label, b.label FROM nodes a JOIN nodes b ON a.pk = b.pk),
reach(s, d) AS (SELECT label, label FROM nodes UNION SELECT r.s, e.d FROM reach r JOIN edges e ON r.d = e.s),
comp AS (SELECT s AS label, MIN(d) AS component FROM reach GROUP BY s)
SELECT n.source, n.customer_id, c.component, COUNT(*) OVER (PARTITION BY c.component) AS size
FROM nodes n JOIN comp c USING (label)
"""
