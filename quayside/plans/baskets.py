"""True order values and item sales rebuilt from distinct order lines.

A line is identified by (order_id, item_id); exact repeated rows are taken
once.  Order value is the sum of item prices, not the running ``total``.
Deduplication shuffles once on ``order_id``; every per-order aggregate that
follows reuses that partitioning, and per-customer figures are aggregated
before any join to the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import cents, month_label, sum_cents
from quayside.operators.lines import distinct_lines_by_order
from quayside.operators.ranking import top_k_per_group
from quayside.sources.tables import read_table


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_lines")


def values_per_order(order_lines: DataFrame) -> DataFrame:
    """One row per order: customer, day, distinct lines, item sum, final running total, consistency.

    ``consistent`` holds when the largest non-NULL total is within one cent of
    the item sum; a NULL or negated total on the last line makes it false.
    """
    per_order = (distinct_lines_by_order(order_lines, "customer_id", "ds", "customer_segment", "item_price", "total").groupBy("order_id")
                 .agg(F.max("customer_id").alias("customer_id"), F.max("ds").alias("ds"),
                      F.max("customer_segment").alias("segment"),
                      F.count_distinct("item_id").alias("lines"),
                      F.sum(cents("item_price")).alias("item_cents"),
                      F.max("total").alias("final_total")))
    consistent = F.coalesce(F.abs(cents("final_total") - F.col("item_cents")) <= 1, F.lit(False))
    return per_order.select("order_id", "customer_id", "ds", "segment", "lines", "item_cents",
                            (F.col("item_cents") / F.lit(100.0)).alias("item_sum"), "final_total",
                            consistent.alias("consistent"))


def daily_true_gross(values: DataFrame) -> DataFrame:
    """Per (customer_id, ds) of orders: orders, distinct lines, summed item value."""
    return (values.groupBy("customer_id", "ds")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"),
                 sum_cents("item_cents").alias("order_value")))


def item_sales(order_lines: DataFrame) -> DataFrame:
    """Per (ds, item_id): item name, distinct orders holding the item, revenue from item prices."""
    return (distinct_lines_by_order(order_lines, "ds", "item_name", "item_price").groupBy("ds", "item_id")
            .agg(F.max("item_name").alias("item_name"), F.count_distinct("order_id").alias("orders"),
                 F.sum(cents("item_price")).alias("_cents"))
            .select("ds", "item_id", "item_name", "orders", (F.col("_cents") / F.lit(100.0)).alias("revenue")))


def pair_counts(order_lines: DataFrame) -> DataFrame:
    """Orders containing each unordered pair of different items (item_a < item_b).

    Orders are first reduced to their sorted item set and counted per distinct
    set; pairs are expanded from the distinct sets only, never per order, so
    the work after the first aggregation depends on how many different baskets
    exist (bounded by the catalog), not on the number of orders.
    """
    baskets = (order_lines.select("order_id", "item_id").groupBy("order_id")
               .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
               .where(F.size("items") >= 2)
               .groupBy("items").agg(F.count(F.lit(1)).alias("orders")))
    pairs = F.expr("""flatten(transform(sequence(1, size(items) - 1), i ->
                       transform(sequence(i + 1, size(items)), j ->
                         named_struct('item_a', element_at(items, i), 'item_b', element_at(items, j)))))""")
    return (baskets.select("orders", F.explode(pairs).alias("p"))
            .groupBy(F.col("p.item_a").alias("item_a"), F.col("p.item_b").alias("item_b"))
            .agg(F.sum("orders").alias("orders")))


def known_customer_values(order_lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Per dimension customer: segment, true order value and distinct orders."""
    per_customer = (distinct_lines_by_order(order_lines, "customer_id", "item_price").where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id", "order_id").agg(F.sum(cents("item_price")).alias("_cents"))
                    .groupBy("customer_id")
                    .agg(F.sum("_cents").alias("_cents"), F.count(F.lit(1)).alias("orders")))
    return (per_customer.join(dim.select("customer_id", "segment"), "customer_id")
            .select("segment", "customer_id", (F.col("_cents") / F.lit(100.0)).alias("order_value"), "orders"))


def top_customers(values: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest order value per segment (ties by customer_id)."""
    return top_k_per_group(values, ["segment"], [F.desc("order_value"), F.asc("customer_id")], k)


def region_monthly(order_lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Per (region, month): distinct buyers, distinct orders and item revenue of known customers.

    An order belongs to one customer.  Lines are reduced to one row per customer and
    month before the join, so a busy customer weighs no more there than any other.
    """
    per_month = (distinct_lines_by_order(order_lines, "customer_id", "ds", "item_price").where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", month_label("ds").alias("month"), "order_id")
                 .agg(F.sum(cents("item_price")).alias("_cents"))
                 .groupBy("customer_id", "month").agg(F.count("order_id").alias("_orders"), F.sum("_cents").alias("_cents")))
    # A customer listed several times under one region is one buyer, whose lines join each listing.
    regions = dim.groupBy("customer_id", "region").agg(F.count("*").alias("_listed"))
    return (per_month.join(regions, "customer_id").groupBy("region", "month")
            .agg(F.count("*").alias("customers"), F.sum("_orders").alias("orders"),
                 (F.sum(F.col("_cents") * F.col("_listed")) / F.lit(100.0)).alias("revenue")))


def approx_distinct_customers(order_lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per ds: exact line count and a HyperLogLog++ estimate of distinct customers.

    A 1% relative standard deviation keeps the estimate within 5% of the exact
    count with overwhelming probability; it is capped by the non-NULL id count,
    which the exact distinct count can never exceed.
    """
    estimate = F.approx_count_distinct("customer_id", rsd=relative_error)
    return (order_lines.groupBy("ds")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.least(estimate, F.count("customer_id")).cast("long").alias("approx_customers")))


def order_value_quantiles(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per segment: exact order count and approximate p50, p90, p99 of order value.

    ``percentile_approx`` merges mergeable summaries per task, so a segment
    holding most orders costs no more than any other; its rank error is at
    most orders / accuracy.
    """
    q = F.percentile_approx("item_sum", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("segment", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# ---------------------------------------------------------------- runners

def order_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's true value from its distinct lines, checked against the final running total."""
    return values_per_order(_lines(spark, source_dir)).select(
        "order_id", "customer_id", "ds", "lines", "item_sum", "final_total", "consistent")


def customer_daily_true_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and day: orders, distinct lines and true order value from item prices."""
    return daily_true_gross(values_per_order(_lines(spark, source_dir)))


def item_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and item: orders holding the item and revenue from its prices."""
    return item_sales(_lines(spark, source_dir))


def item_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders containing each pair of different items together."""
    return pair_counts(_lines(spark, source_dir))


def top_customers_per_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten known customers with the highest true order value per dimension segment, ranked."""
    values = known_customer_values(_lines(spark, source_dir), read_table(spark, source_dir, "dim_customer"))
    return top_customers(values)


def monthly_gross_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active buyers, orders and true order value per customer region and month."""
    return region_monthly(_lines(spark, source_dir), read_table(spark, source_dir, "dim_customer"))


def approx_daily_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order day: exact line count and an estimate of distinct customers (within 5%)."""
    return approx_distinct_customers(_lines(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per line segment: order count and approximate median, 90th and 99th percentile order value."""
    return order_value_quantiles(values_per_order(_lines(spark, source_dir)))


# ------------------------------------------------------------ oracle SQL

DISTINCT_LINES_SQL = "(SELECT DISTINCT * FROM order_lines)"

ORDER_VALUES_SQL = f"""
SELECT order_id, MAX(customer_id) AS customer_id, MAX(ds) AS ds, COUNT(DISTINCT item_id) AS lines,
       SUM(CAST(ROUND(item_price * 100) AS BIGINT)) / 100.0 AS item_sum, MAX(total) AS final_total,
       COALESCE(abs(CAST(ROUND(MAX(total) * 100) AS BIGINT) - SUM(CAST(ROUND(item_price * 100) AS BIGINT))) <= 1,
                false) AS consistent
FROM {DISTINCT_LINES_SQL} GROUP BY order_id
"""

CUSTOMER_DAILY_TRUE_GROSS_SQL = f"""
SELECT customer_id, ds, COUNT(*) AS orders, SUM(lines) AS lines,
       SUM(CAST(ROUND(item_sum * 100) AS BIGINT)) / 100.0 AS order_value
FROM ({ORDER_VALUES_SQL}) GROUP BY ALL
"""

ITEM_DAILY_SALES_SQL = f"""
SELECT ds, item_id, MAX(item_name) AS item_name, COUNT(DISTINCT order_id) AS orders,
       SUM(CAST(ROUND(item_price * 100) AS BIGINT)) / 100.0 AS revenue
FROM {DISTINCT_LINES_SQL} GROUP BY ds, item_id
"""

ITEM_PAIR_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT order_id, item_id FROM order_lines)
SELECT a.item_id AS item_a, b.item_id AS item_b, COUNT(DISTINCT a.order_id) AS orders
FROM l a JOIN l b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY ALL
"""

TOP_CUSTOMERS_PER_SEGMENT_SQL = f"""
WITH v AS (
  SELECT d.segment, o.customer_id, SUM(CAST(ROUND(o.item_price * 100) AS BIGINT)) / 100.0 AS order_value,
         COUNT(DISTINCT o.order_id) AS orders
  FROM {DISTINCT_LINES_SQL} o JOIN dim_customer d ON o.customer_id = d.customer_id
  GROUP BY d.segment, o.customer_id)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY segment ORDER BY order_value DESC, customer_id) AS INTEGER) AS rank
FROM v QUALIFY rank <= 10
"""

MONTHLY_GROSS_BY_REGION_SQL = f"""
SELECT d.region, strftime(o.ds, '%Y-%m') AS month, COUNT(DISTINCT o.customer_id) AS customers,
       COUNT(DISTINCT o.order_id) AS orders, SUM(CAST(ROUND(o.item_price * 100) AS BIGINT)) / 100.0 AS revenue
FROM {DISTINCT_LINES_SQL} o JOIN dim_customer d ON o.customer_id = d.customer_id
GROUP BY ALL
"""
