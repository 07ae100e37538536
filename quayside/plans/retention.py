"""Customers over time: retention by cohort, and the dimension refreshed from actual orders.

Both jobs reduce the order lines to one row per customer before anything else
happens, so a customer with very many lines sends one row per task to the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.columns import cents
from quayside.operators.calendar import as_date
from quayside.operators.lines import distinct_lines_by_order
from quayside.session import new_work_dir
from quayside.sinks.catalog import ensure_layer, replace_table
from quayside.sources.tables import read_table

ACTIVE_DAYS = 180


def retention(order_lines: DataFrame) -> DataFrame:
    """Per cohort (month of a customer's first order) and later month: how many customers ordered again.

    Months without orders are listed up to the newest month of the input.  Lines
    without a customer or a day are left out.
    """
    month = F.year("ds") * 12 + F.month("ds") - 1
    customers = (order_lines.where(F.col("customer_id").isNotNull() & F.col("ds").isNotNull())
                 .groupBy("customer_id").agg(F.collect_set(month).alias("months")))
    active = (customers.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").count())
    # From here on there is one row per cohort.
    cohorts = active.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias("active"),
                                           F.max("month").alias("newest"))
    listed = (cohorts.withColumn("newest", F.max("newest").over(Window.partitionBy()))
              .select("cohort", "active", F.explode(F.sequence("cohort", "newest")).alias("month")))
    size = F.col("active")[F.col("cohort")]
    again = F.coalesce(F.try_element_at("active", F.col("month")), F.lit(0))
    return listed.select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"), size.alias("cohort_size"), again.alias("active_customers"),
        (again / size).alias("retention"))


def refreshed_dimension(dim_customer: DataFrame, order_lines: DataFrame, as_of: str | dt.date) -> DataFrame:
    """``dim_customer`` with order count, value, average and recency taken from the lines up to ``as_of``.

    Repeated lines count once.  An order belongs to the smallest customer id on its
    lines.  Customers without orders get 0 orders and value, no dates, and are inactive.
    """
    day = F.lit(as_date(as_of))
    orders = (distinct_lines_by_order(order_lines.where(F.col("ds") <= day), "customer_id", "item_price", "ds").groupBy("order_id")
              .agg(F.min("customer_id").alias("customer_id"), F.sum(cents("item_price")).alias("value"),
                   F.max("ds").alias("newest")))
    totals = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("_orders"), F.coalesce(F.sum("value"), F.lit(0)).alias("_value"),
                   F.max("newest").alias("_newest")))
    since = F.datediff(day, "_newest")
    return dim_customer.join(totals, "customer_id", "left").withColumns({
        "total_orders": F.coalesce("_orders", F.lit(0)),
        "lifetime_value": F.coalesce(F.col("_value") / 100, F.lit(0.0)),
        "average_order_value": F.round(F.col("_value") / F.col("_orders")) / 100,
        "last_order_date": F.col("_newest"),
        "days_since_last_order": since,
        "is_active": F.coalesce(since <= ACTIVE_DAYS, F.lit(False)),
    }).select(*dim_customer.columns)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new customers who order again in each later month."""
    return retention(read_table(spark, source_dir, "order_lines"))


def customer_dimension_refresh(spark: SparkSession, source_dir: str, as_of: str = "2025-12-31",
                               table: str = "lake.dim_customer_refreshed", root: str | None = None) -> DataFrame:
    """Store the customer dimension with figures derived from the actual orders as a new table."""
    root = root or new_work_dir(spark, "lake_tables")
    layer = table.split(".")[0]
    ensure_layer(spark, layer, f"{root}/{layer}")
    replace_table(refreshed_dimension(read_table(spark, source_dir, "dim_customer"),
                                      read_table(spark, source_dir, "order_lines"), as_of), table, root)
    return spark.table(table)


# ------------------------------------------------------------ reference SQL

CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT customer_id, year(ds) * 12 + month(ds) - 1 AS m FROM order_lines
           WHERE customer_id IS NOT NULL AND ds IS NOT NULL),
c AS (SELECT customer_id, MIN(m) AS cohort FROM o GROUP BY customer_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort),
g AS (SELECT cohort, cohort_size, UNNEST(range(cohort, (SELECT MAX(m) FROM o) + 1)) AS m FROM s),
a AS (SELECT cohort, m, COUNT(*) AS n FROM o JOIN c USING (customer_id) GROUP BY ALL)
SELECT printf('%04d-%02d', g.cohort // 12, g.cohort % 12 + 1) AS cohort_month,
       CAST(g.m - g.cohort AS INTEGER) AS months_since, cohort_size, COALESCE(n, 0) AS active_customers,
       COALESCE(n, 0) / cohort_size AS retention
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.m = g.m
"""

CUSTOMER_DIMENSION_REFRESH_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE ds <= DATE '2025-12-31'),
o AS (SELECT MIN(customer_id) AS customer_id, SUM(CAST(ROUND(item_price * 100) AS BIGINT)) AS v, MAX(ds) AS newest
      FROM l GROUP BY order_id),
t AS (SELECT customer_id AS id, COUNT(*) AS n, COALESCE(SUM(v), 0) AS v, MAX(newest) AS newest FROM o GROUP BY customer_id)
SELECT d.* REPLACE (COALESCE(DATE '2025-12-31' - newest <= 180, false) AS is_active, COALESCE(v / 100.0, 0) AS lifetime_value,
                    ROUND(v / n) / 100.0 AS average_order_value, COALESCE(n, 0) AS total_orders, newest AS last_order_date,
                    CAST(DATE '2025-12-31' - newest AS INTEGER) AS days_since_last_order)
FROM dim_customer d LEFT JOIN t ON t.id = d.customer_id
"""
