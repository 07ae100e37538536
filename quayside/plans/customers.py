"""Customer-dimension reports, dimension checks and fact-to-dimension lookups.

The dimension has one row per customer; order lines reference customers with
a heavy skew (one customer can hold a tenth of all lines or more).  Reports
that only need per-customer figures aggregate the lines per customer before
joining, so the join sees one row per customer.  The one job that must keep
every line (``order_segment_lookup``) joins the lines themselves, where adaptive execution splits customers with very many.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import month_label
from quayside.operators.calendar import as_date
from quayside.operators.quality import key_violations
from quayside.session import table_path
from quayside.sources.schemas import DIM_CUSTOMER
from quayside.sources.tables import read_parquet_or_empty, read_table


def _dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "dim_customer")


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_lines")


def counts_by_segment(dim: DataFrame) -> DataFrame:
    """Per segment (exact text, NULL last): customers, active customers, and the per-segment count again."""
    return (dim.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("total_customers"), F.count_if(F.col("is_active")).alias("active_customers"))
            .select("total_customers", "active_customers", "segment",
                    F.col("total_customers").alias("count_by_segment"))
            .orderBy(F.asc_nulls_last("segment")))


def profile_by_segment(dim: DataFrame) -> DataFrame:
    """Per segment (NULL last): size, mean lifetime value, active customers."""
    return (dim.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("count"), F.avg("lifetime_value").alias("avg_ltv"),
                 F.count_if(F.col("is_active")).alias("active_count"))
            .orderBy(F.asc_nulls_last("segment")))


def cohorts(dim: DataFrame) -> DataFrame:
    """Per (acquisition month, segment): customers, active customers, mean lifetime value."""
    return (dim.groupBy(month_label("acquisition_date").alias("acquisition_month"), "segment")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("is_active")).alias("active_customers"),
                 F.avg("lifetime_value").alias("avg_lifetime_value")))


def stale_average_order_values(dim: DataFrame, tolerance: float = 0.006) -> DataFrame:
    """Rows whose average_order_value is not lifetime_value / total_orders to the cent.

    Rows with a NULL input or zero orders are reported too, ratio NULL where it
    cannot be computed.
    """
    ratio = F.when(F.col("total_orders") != 0, F.col("lifetime_value") / F.col("total_orders"))
    return (dim.select("customer_id", "lifetime_value", "total_orders", "average_order_value",
                       ratio.alias("ratio"))
            .where(F.col("ratio").isNull() | F.col("average_order_value").isNull()
                   | (F.abs(F.col("average_order_value") - F.col("ratio")) > F.lit(tolerance))))


def recency(order_lines: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per ordering customer: last order day, whole days since it, active (at most 180 days)."""
    last = (order_lines.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.max("ds").alias("last_ds")))
    days = F.datediff(F.lit(as_date(as_of)), F.col("last_ds"))
    return last.select("customer_id", "last_ds", days.alias("days_since_last_order"),
                       (days <= 180).alias("is_active"))


def unknown_customers(order_lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Customer ids on lines that the dimension lacks (NULL one row): lines, orders, first and last day."""
    per_customer = (order_lines.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
                         F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")))
    return per_customer.join(dim.select("customer_id"), "customer_id", "left_anti")


def segment_mismatches(order_lines: DataFrame, dim: DataFrame) -> DataFrame:
    """(customer_id, fact_segment, dim_segment, lines) where the line's segment differs from the dimension's."""
    per_segment = (order_lines.where(F.col("customer_id").isNotNull())
                   .groupBy("customer_id", F.col("customer_segment").alias("fact_segment"))
                   .agg(F.count(F.lit(1)).alias("lines")))
    return (per_segment.join(dim.select("customer_id", F.col("segment").alias("dim_segment")), "customer_id")
            .where(~F.col("fact_segment").eqNullSafe(F.col("dim_segment")))
            .select("customer_id", "fact_segment", "dim_segment", "lines"))


def segment_lookup(order_lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Each line with the dimension's segment, or its own segment when the customer is not in the dimension."""
    dim_segments = dim.select("customer_id", F.col("segment").alias("_dim_segment"), F.lit(True).alias("_found"))
    lines = order_lines.select("order_id", "item_id", "customer_id", "customer_segment")
    joined = lines.join(dim_segments, "customer_id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.select("order_id", "item_id", "customer_id",
                         F.when(found, F.col("_dim_segment")).otherwise(F.col("customer_segment")).alias("segment"),
                         found.alias("from_dimension"))


# ---------------------------------------------------------------- runners

def segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and active customers per dimension segment, sorted by segment."""
    return counts_by_segment(_dim(spark, source_dir))


def segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, mean lifetime value and active count per dimension segment, sorted by segment."""
    return profile_by_segment(_dim(spark, source_dir))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, active customers and mean lifetime value per acquisition month and segment."""
    return cohorts(_dim(spark, source_dir))


def average_order_value_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension rows whose stored average order value is not lifetime value over orders, to the cent."""
    return stale_average_order_values(_dim(spark, source_dir))


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated keys of the dimension, the product list and the shop customers."""
    checks = [("dim_customer", "customer_id"), ("product_inventory", "sku"), ("shop_customers", "customer_id")]
    parts = [key_violations(read_table(spark, source_dir, t), k, t) for t, k in checks]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def customer_recency(spark: SparkSession, source_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Per ordering customer: last order day, days since it and the active flag."""
    return recency(_lines(spark, source_dir), as_of)


def unknown_customer_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids on order lines that the dimension lacks, with lines, orders and date range."""
    return unknown_customers(_lines(spark, source_dir), _dim(spark, source_dir))


def segment_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose segment on order lines differs from the dimension's."""
    return segment_mismatches(_lines(spark, source_dir), _dim(spark, source_dir))


def order_segment_lookup(spark: SparkSession, source_dir: str, dim_path: str | None = None) -> DataFrame:
    """Segment lookup; a dimension path that does not exist counts as an empty dimension."""
    dim = read_parquet_or_empty(spark, dim_path or table_path(source_dir, "dim_customer"), DIM_CUSTOMER)
    return segment_lookup(_lines(spark, source_dir), dim)


# ------------------------------------------------------------ oracle SQL

SEGMENT_COUNTS_SQL = """
SELECT COUNT(*) AS total_customers, COUNT(*) FILTER (WHERE is_active) AS active_customers, segment,
       COUNT(*) AS count_by_segment
FROM dim_customer GROUP BY segment ORDER BY segment ASC NULLS LAST
"""

SEGMENT_PROFILE_SQL = """
SELECT segment, COUNT(*) AS count, AVG(lifetime_value) AS avg_ltv, COUNT(*) FILTER (WHERE is_active) AS active_count
FROM dim_customer GROUP BY segment ORDER BY segment ASC NULLS LAST
"""

CUSTOMER_COHORTS_SQL = """
SELECT strftime(acquisition_date, '%Y-%m') AS acquisition_month, segment, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE is_active) AS active_customers, AVG(lifetime_value) AS avg_lifetime_value
FROM dim_customer GROUP BY ALL
"""

AVERAGE_ORDER_VALUE_CHECK_SQL = """
SELECT customer_id, lifetime_value, total_orders, average_order_value, ratio
FROM (SELECT *, CASE WHEN total_orders <> 0 THEN lifetime_value / total_orders END AS ratio FROM dim_customer)
WHERE ratio IS NULL OR average_order_value IS NULL OR abs(average_order_value - ratio) > 0.006
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'dim_customer' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM dim_customer GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'product_inventory', sku, COUNT(*) FROM product_inventory GROUP BY sku HAVING sku IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'shop_customers', CAST(customer_id AS VARCHAR), COUNT(*)
FROM shop_customers GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
"""

CUSTOMER_RECENCY_SQL = """
SELECT customer_id, MAX(ds) AS last_ds, CAST(DATE '2025-12-31' - MAX(ds) AS INTEGER) AS days_since_last_order,
       DATE '2025-12-31' - MAX(ds) <= 180 AS is_active
FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

UNKNOWN_CUSTOMER_LINES_SQL = """
SELECT customer_id, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders, MIN(ds) AS first_ds, MAX(ds) AS last_ds
FROM order_lines o
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = o.customer_id)
GROUP BY customer_id
"""

SEGMENT_DISAGREEMENT_SQL = """
SELECT o.customer_id, o.customer_segment AS fact_segment, d.segment AS dim_segment, COUNT(*) AS lines
FROM order_lines o JOIN dim_customer d USING (customer_id)
WHERE o.customer_segment IS DISTINCT FROM d.segment
GROUP BY ALL
"""

ORDER_SEGMENT_LOOKUP_SQL = """
SELECT o.order_id, o.item_id, o.customer_id,
       CASE WHEN d.customer_id IS NOT NULL THEN d.segment ELSE o.customer_segment END AS segment,
       d.customer_id IS NOT NULL AS from_dimension
FROM order_lines o LEFT JOIN dim_customer d ON o.customer_id = d.customer_id
"""
