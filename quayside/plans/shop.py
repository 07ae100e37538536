"""Shop reports: delivered order value by customer country and segment.

Orders are skewed towards a few customers, so every report aggregates orders
per customer (partial aggregation before the shuffle absorbs hot customers)
and only then joins the customer table, whose key is unique: the join moves
at most one row per customer and key, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import (CLEAN_SHOP_STATUSES, cents, is_one_of, month_label,
                                        sum_cents, sum_money)
from quayside.operators.ranking import rank_within_groups, top_k_per_group
from quayside.sinks.files import write_parquet
from quayside.session import new_work_dir
from quayside.sources.tables import read_table

DELIVERED = "delivered"


def _shop(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "shop_orders"), read_table(spark, source_dir, "shop_customers")


def delivered_per_customer(orders: DataFrame, *keys: str) -> DataFrame:
    """Delivered orders pre-aggregated per customer (and extra keys).

    Status must be exactly 'delivered' (no trimming, case-sensitive).  Returns
    customer_id, keys, gmv_cents (sum of non-NULL amounts in cents),
    orders (non-NULL order ids), last_order_date.
    """
    return (orders.where(F.col("status") == DELIVERED)
            .where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", *keys)
            .agg(F.sum(cents("amount")).alias("gmv_cents"),
                 F.count("order_id").alias("orders"),
                 F.max("order_date").alias("last_order_date")))


def gmv_by_segment(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered order value and order count per customer (country, segment).

    Orders with a NULL or unknown customer drop out; repeated order rows count
    each time; a NULL order id adds to gmv but not to orders; gmv is 0 when
    every amount of a group is NULL.  NULL country or segment is its own group.
    """
    per_customer = delivered_per_customer(orders)
    return (per_customer.join(customers.select("customer_id", "country", "segment"), "customer_id")
            .groupBy("country", "segment")
            .agg(F.coalesce(sum_cents("gmv_cents"), F.lit(0.0)).alias("gmv"),
                 F.sum("orders").cast("long").alias("orders")))


def top_segments(gmv: DataFrame, k: int = 3) -> DataFrame:
    """The k segments with the highest gmv per country, ranked 1..k (ties by segment, NULL last)."""
    return top_k_per_group(gmv, ["country"], [F.desc("gmv"), F.asc_nulls_last("segment")], k,
                           rank_col="rank_in_country")


def country_monthly_gmv(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered value, order count and distinct buyers per (country, order month)."""
    per_customer = delivered_per_customer(orders.withColumn("order_month", month_label("order_date")),
                                          "order_month")
    # Rows are unique per (customer_id, order_month) and customer_id is unique in
    # the customer table, so counting rows counts distinct buyers.
    return (per_customer.join(customers.select("customer_id", "country"), "customer_id")
            .groupBy("country", "order_month")
            .agg(F.coalesce(sum_cents("gmv_cents"), F.lit(0.0)).alias("gmv"),
                 F.sum("orders").cast("long").alias("orders"),
                 F.count(F.lit(1)).alias("customers")))


def payment_mix(orders: DataFrame) -> DataFrame:
    """Order count, amount total and mean amount per (payment_method, raw status)."""
    return (orders.groupBy("payment_method", "status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 sum_money("amount").alias("amount_total"),
                 (sum_money("amount") / F.count("amount")).alias("avg_amount")))


def customer_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: delivered orders and value, last delivered day, rank by value in country.

    Every customer appears, also those without orders (0 orders, 0 value, NULL
    day).  The rank numbers all customers of a country by value descending,
    ties by customer_id; it is computed without gathering a country into one
    task (see ``rank_within_groups``).
    """
    per_customer = delivered_per_customer(orders)
    valued = (customers.select("customer_id", "country", "segment")
              .join(per_customer, "customer_id", "left")
              .select("customer_id", "country", "segment",
                      F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("delivered_orders"),
                      F.coalesce(F.col("gmv_cents") / F.lit(100.0), F.lit(0.0)).alias("gmv"),
                      F.col("last_order_date")))
    return rank_within_groups(valued, ["country"], [F.desc("gmv"), F.asc("customer_id")],
                              rank_col="rank_in_country")


def status_audit(orders: DataFrame) -> DataFrame:
    """Each raw status (exact text, NULL one row) with its row count and how reports treat it."""
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
            .select("status", "orders",
                    is_one_of("status", CLEAN_SHOP_STATUSES).alias("is_clean"),
                    F.coalesce(F.col("status") == DELIVERED, F.lit(False)).alias("counted_as_delivered")))


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows whose customer is NULL ('null_customer') or unknown ('unknown_customer').

    A row-level anti join, in which adaptive execution splits customers with very many orders.
    """
    known = customers.select("customer_id").distinct()
    orphans = orders.join(known, "customer_id", "left_anti")
    return orphans.select(*orders.columns,
                          F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
                          .otherwise(F.lit("unknown_customer")).alias("reason"))


def _item_part(part: Column) -> Column:
    """(item, quantity) of a text like 'Item 7 x2', white space around it ignored; NULL for any other text."""
    text = F.regexp_replace(part, r"(?U)^\s+|\s+$", "")
    item, quantity = (F.regexp_extract(text, "^Item ([0-9]+) x([0-9]+)$", group).try_cast("bigint") for group in (1, 2))
    return F.when(item.isNotNull() & quantity.isNotNull(), F.struct(item.alias("item"), quantity.alias("quantity")))


def with_item_parts(orders: DataFrame) -> DataFrame:
    """Delivered orders with ``parts``, the items their text names; a part that cannot be read is NULL."""
    return orders.where(F.col("status") == DELIVERED).withColumn("parts", F.transform(F.split("item_details", ";"), _item_part))


def item_sales(delivered: DataFrame) -> DataFrame:
    """Units and orders per (item, order_month), from the readable parts of ``with_item_parts``.

    An order that names an item twice adds both quantities but counts once.
    """
    read = delivered.select(month_label("order_date").alias("order_month"), F.filter("parts", lambda p: p.isNotNull()).alias("parts"))
    parts = read.select("order_month", F.col("parts.item").alias("items"), F.posexplode("parts").alias("at", "part"))
    first = F.array_position("items", F.col("part.item")) == F.col("at") + 1
    return (parts.groupBy(F.col("part.item").alias("item"), "order_month")
            .agg(F.sum("part.quantity").alias("units"), F.count_if(first).alias("orders")))


def dedup_orders(orders: DataFrame) -> DataFrame:
    """Each distinct order row once (NULL equal to NULL), columns unchanged."""
    return orders.distinct()


# Delivered value per customer, then per (country, segment), then the top k per
# country, in Spark SQL over two DataFrames passed in as named relations.
TOP_SEGMENTS_SPARK_SQL = """
WITH per_customer AS (
  SELECT customer_id, SUM(CAST(ROUND(amount * 100) AS BIGINT)) AS gmv_cents, COUNT(order_id) AS orders
  FROM {orders} WHERE status = 'delivered' AND customer_id IS NOT NULL
  GROUP BY ALL),
metrics AS (
  SELECT c.country, c.segment, COALESCE(SUM(p.gmv_cents) / 100D, 0D) AS gmv, SUM(p.orders) AS orders
  FROM per_customer p JOIN {customers} c USING (customer_id)
  GROUP BY ALL)
SELECT country, segment, gmv, orders, rank_in_country
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY gmv DESC, segment ASC NULLS LAST)
                AS rank_in_country FROM metrics)
WHERE rank_in_country <= {k}
"""


def top_segments_in_sql(orders: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """``top_segments(gmv_by_segment(...))`` written in Spark SQL.

    The DataFrames are bound as relations of one query, so Catalyst plans the
    filter, both aggregates, the join and the ranking together, as for the
    DataFrame form (including the per-customer pre-aggregation that keeps
    busy customers from skewing the join); nothing is collected in between.
    """
    return orders.sparkSession.sql(TOP_SEGMENTS_SPARK_SQL, orders=orders, customers=customers, k=k)


# ---------------------------------------------------------------- runners

def shop_gmv_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered order value and order count per customer country and segment."""
    return gmv_by_segment(*_shop(spark, source_dir))


def shop_top_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three segments with the highest delivered order value in each country, ranked."""
    return top_segments(shop_gmv_by_segment(spark, source_dir))


def shop_country_monthly_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered order value, orders and distinct buyers per customer country and month."""
    return country_monthly_gmv(*_shop(spark, source_dir))


def shop_payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count, total and mean amount per payment method and raw status."""
    return payment_mix(read_table(spark, source_dir, "shop_orders"))


def shop_customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shop customer: delivered orders and value, last delivered day and rank within the country."""
    return customer_value(*_shop(spark, source_dir))


def shop_status_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw shop status with its row count and whether reports count it."""
    return status_audit(read_table(spark, source_dir, "shop_orders"))


def shop_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop orders whose customer is NULL or unknown, with the reason."""
    return orphan_orders(*_shop(spark, source_dir))


def shop_item_sales(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Delivered units and orders per item and month; orders with unreadable item text are also written apart."""
    out = output_dir or new_work_dir(spark, "shop_item_sales")
    delivered = with_item_parts(read_table(spark, source_dir, "shop_orders"))
    unreadable = F.col("parts").isNull() | F.exists("parts", lambda p: p.isNull())
    write_parquet(delivered.where(unreadable).drop("parts"), f"{out}/unreadable")
    return item_sales(delivered)


def shop_top_segments_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three segments with the highest delivered value in each country, written in Spark SQL."""
    return top_segments_in_sql(*_shop(spark, source_dir))


def shop_dedup_orders(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the deduplicated shop orders as a Parquet table and read it back."""
    out = output_dir or new_work_dir(spark, "shop_dedup_orders")
    orders = read_table(spark, source_dir, "shop_orders")
    write_parquet(dedup_orders(orders), out)
    return spark.read.parquet(out).select(*orders.columns)


# ------------------------------------------------------------ oracle SQL

_DELIVERED_VALUE_SQL = "COALESCE(SUM(CAST(ROUND(o.amount * 100) AS BIGINT)), 0) / 100.0"

GMV_BY_SEGMENT_SQL = f"""
SELECT c.country, c.segment, {_DELIVERED_VALUE_SQL} AS gmv, COUNT(o.order_id) AS orders
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.status = 'delivered'
GROUP BY c.country, c.segment
"""

TOP_SEGMENTS_SQL = f"""
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY country ORDER BY gmv DESC, segment ASC NULLS LAST) AS INTEGER)
       AS rank_in_country
FROM ({GMV_BY_SEGMENT_SQL}) g
QUALIFY rank_in_country <= 3
"""

COUNTRY_MONTHLY_GMV_SQL = f"""
SELECT c.country, strftime(o.order_date, '%Y-%m') AS order_month, {_DELIVERED_VALUE_SQL} AS gmv,
       COUNT(o.order_id) AS orders, COUNT(DISTINCT o.customer_id) AS customers
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.status = 'delivered'
GROUP BY ALL
"""

PAYMENT_MIX_SQL = """
SELECT payment_method, status, COUNT(*) AS orders,
       SUM(CAST(ROUND(amount * 100) AS BIGINT)) / 100.0 AS amount_total,
       SUM(CAST(ROUND(amount * 100) AS BIGINT)) / 100.0 / COUNT(amount) AS avg_amount
FROM shop_orders GROUP BY ALL
"""

CUSTOMER_VALUE_SQL = """
WITH v AS (
  SELECT c.customer_id, c.country, c.segment,
         COUNT(o.order_id) AS delivered_orders,
         COALESCE(SUM(CAST(ROUND(o.amount * 100) AS BIGINT)), 0) / 100.0 AS gmv,
         MAX(o.order_date) AS last_order_date
  FROM shop_customers c
  LEFT JOIN shop_orders o ON o.customer_id = c.customer_id AND o.status = 'delivered'
  GROUP BY c.customer_id, c.country, c.segment)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY country ORDER BY gmv DESC, customer_id) AS INTEGER)
       AS rank_in_country
FROM v
"""

STATUS_AUDIT_SQL = """
SELECT status, COUNT(*) AS orders,
       COALESCE(status IN ('pending', 'shipped', 'delivered', 'cancelled'), false) AS is_clean,
       COALESCE(status = 'delivered', false) AS counted_as_delivered
FROM shop_orders GROUP BY status
"""

ORPHAN_ORDERS_SQL = """
SELECT o.*, CASE WHEN o.customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM shop_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
"""

DEDUP_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"

ITEM_SALES_SQL = r"""
WITH o AS (SELECT ROW_NUMBER() OVER () AS id, strftime(order_date, '%Y-%m') AS order_month, item_details
           FROM shop_orders WHERE status = 'delivered'),
p AS (SELECT id, order_month, UNNEST(string_split(item_details, ';')) AS part FROM o),
r AS (SELECT id, order_month, regexp_extract(part, '^\s*Item ([0-9]+) x([0-9]+)\s*$', ['item', 'quantity']) AS r FROM p)
SELECT CAST(r.item AS BIGINT) AS item, order_month, SUM(CAST(r.quantity AS BIGINT)) AS units, COUNT(DISTINCT id) AS orders
FROM r WHERE r.item <> '' GROUP BY ALL
"""
