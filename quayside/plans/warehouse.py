"""Bike-parts warehouse: raw and analytical layers and revenue reports.

Sales arrive as CSV and the product list as a JSON array.  The load step
stores both unchanged in a raw layer (plus a product table with renamed
columns) and audits the counts; the transform step joins sales to products
and publishes monthly revenue per category and product name to an
analytical layer.  The product list is small, so Spark broadcasts it by its size
in bytes and sales are not shuffled before they are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import cents, month_label
from quayside.operators.ranking import top_k_per_group
from quayside.session import new_work_dir
from quayside.sinks.catalog import ensure_layer, replace_table
from quayside.sinks.files import write_json
from quayside.sources.files import read_csv, read_json
from quayside.sources.schemas import PRODUCT_INVENTORY, RETAIL_ORDERS
from quayside.sources.tables import read_table

RAW_LAYER = "raw_layer"
ANALYTICAL_LAYER = "analytical_layer"

REVENUE_COLUMNS = ["product_category", "product_name", "sales_month", "total_units_sold",
                   "total_revenue_usd", "distinct_customers"]


def flatten_products(products: DataFrame) -> DataFrame:
    """Product columns renamed for joining to sales."""
    return products.select(F.col("sku").alias("product_sku"), F.col("name").alias("product_name"),
                           F.col("category").alias("product_category"), "unit_price", "is_active")


def load_raw_layer(sales: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Store sales, products and renamed products in the raw layer; return the audit row.

    Creates both layers if absent and replaces earlier tables.  The audit
    counts non-NULL order ids of the stored sales and non-NULL SKUs of the
    renamed product table.  Any read or write error propagates.
    """
    spark = sales.sparkSession
    ensure_layer(spark, RAW_LAYER, f"{root}/{RAW_LAYER}")
    ensure_layer(spark, ANALYTICAL_LAYER, f"{root}/{ANALYTICAL_LAYER}")
    replace_table(sales, f"{RAW_LAYER}.orders", root)
    replace_table(products, f"{RAW_LAYER}.products", root)
    replace_table(flatten_products(spark.table(f"{RAW_LAYER}.products")), f"{RAW_LAYER}.products_flat", root)
    orders_loaded = spark.table(f"{RAW_LAYER}.orders").agg(F.count("order_id")).first()[0]
    products_loaded = spark.table(f"{RAW_LAYER}.products_flat").agg(F.count("product_sku")).first()[0]
    return spark.createDataFrame([(orders_loaded, products_loaded)], "orders_loaded long, products_loaded long")


def load_raw_layer_from_files(spark: SparkSession, sales_csv: str, products_json: str, root: str,
                              sales_multiline: bool = False, distinct: bool = False) -> DataFrame:
    """Read the sales CSV (header, declared types) and the product JSON array, then load them.

    Sales rows hold ids, codes and dates, so the CSV is read line by line and
    a large export splits across tasks; a quoted line break in it fails the
    load (FAILFAST) unless ``sales_multiline`` is set.  With ``distinct``, rows equal in
    every column are loaded once, so that a file delivered twice changes nothing.
    """
    sales = read_csv(spark, sales_csv, RETAIL_ORDERS, multiline=sales_multiline)
    products = read_json(spark, products_json, PRODUCT_INVENTORY, json_array=True)
    return load_raw_layer(sales.distinct(), products.distinct(), root) if distinct else load_raw_layer(sales, products, root)


def revenue_by_category(sales: DataFrame, products_flat: DataFrame) -> DataFrame:
    """Monthly units, revenue and distinct customers per product category and name.

    Each sale pairs with every product row of exactly its SKU (a product listed
    twice counts twice); only active products count.  Names, not SKUs, are
    grouped, so SKUs sharing a name merge into one row.
    """
    active = products_flat.where(F.col("is_active"))
    return (sales.join(active, "product_sku")
            .groupBy("product_category", "product_name", month_label("sale_date").alias("sales_month"))
            .agg(F.sum("quantity").alias("total_units_sold"),
                 (F.sum(F.col("quantity") * cents("unit_price")) / F.lit(100.0)).alias("total_revenue_usd"),
                 F.count_distinct("customer_id").alias("distinct_customers")))


def sorted_by_revenue(report: DataFrame) -> DataFrame:
    return report.orderBy(F.desc_nulls_last("total_revenue_usd"), "product_category", "product_name", "sales_month")


def build_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Build the analytical revenue table from the raw layer and read it back, highest revenue first."""
    report = revenue_by_category(spark.table(f"{RAW_LAYER}.orders"), spark.table(f"{RAW_LAYER}.products_flat"))
    replace_table(report.select(*REVENUE_COLUMNS), f"{ANALYTICAL_LAYER}.revenue_by_category", root)
    return sorted_by_revenue(spark.table(f"{ANALYTICAL_LAYER}.revenue_by_category"))


def run_etl(spark: SparkSession, sales_csv: str, products_json: str, root: str, distinct: bool = False) -> DataFrame:
    """Load the raw layer from files and, only if that succeeds, build and return the report.

    With ``distinct``, rows loaded twice count once.
    """
    load_raw_layer_from_files(spark, sales_csv, products_json, root, distinct=distinct)
    return build_revenue_report(spark, root)


def top_products(report: DataFrame, k: int = 3) -> DataFrame:
    """The k product names with the highest revenue per (category, month), NULL revenue last."""
    ranked = top_k_per_group(report, ["product_category", "sales_month"],
                             [F.desc_nulls_last("total_revenue_usd"), F.asc("product_name")], k)
    return ranked.select("product_category", "sales_month", "product_name", "total_revenue_usd",
                         "total_units_sold", "rank")


def dropped_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales the revenue report leaves out, per reason and month, with rows and units.

    Reasons: unknown_sku (no exact SKU match), inactive, activity_unknown.
    """
    states = products.select("sku", "is_active").distinct()
    reason = (F.when(F.col("sku").isNull(), F.lit("unknown_sku"))
              .when(~F.col("is_active"), F.lit("inactive"))
              .when(F.col("is_active").isNull(), F.lit("activity_unknown")))
    return (sales.join(states, sales["product_sku"] == states["sku"], "left")
            .select(reason.alias("reason"), month_label("sale_date").alias("sales_month"), "quantity")
            .where(F.col("reason").isNotNull())
            .groupBy("reason", "sales_month")
            .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))


def customer_monthly(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per (customer_id, month): sales rows, units, revenue and distinct SKUs of active products."""
    active = products.where(F.col("is_active")).select(F.col("sku").alias("product_sku"), "unit_price").distinct()
    return (sales.where(F.col("customer_id").isNotNull()).join(active, "product_sku")
            .groupBy("customer_id", month_label("sale_date").alias("sales_month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
                 F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
                 F.count_distinct("product_sku").alias("skus")))


def name_collisions(products: DataFrame) -> DataFrame:
    """(category, name) pairs shared by more than one distinct SKU, with active SKU counts."""
    return (products.groupBy("category", "name")
            .agg(F.count_distinct("sku").alias("skus"),
                 F.count_distinct(F.when(F.col("is_active"), F.col("sku"))).alias("active_skus"))
            .where(F.col("skus") > 1))


# ---------------------------------------------------------------- runners

def _warehouse(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "retail_orders"), read_table(spark, source_dir, "product_inventory")


def warehouse_revenue_by_category(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the raw layer from the Parquet tables, then build and read back the report."""
    root = root or new_work_dir(spark, "warehouse")
    load_raw_layer(*_warehouse(spark, source_dir), root)
    return build_revenue_report(spark, root)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three product names with the highest revenue per category and month, ranked."""
    sales, products = _warehouse(spark, source_dir)
    return top_products(revenue_by_category(sales, flatten_products(products)))


def warehouse_dropped_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales the revenue report leaves out, by reason and month."""
    return dropped_sales(*_warehouse(spark, source_dir))


def warehouse_customer_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units, revenue and distinct products per warehouse customer and month."""
    return customer_monthly(*_warehouse(spark, source_dir))


def product_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names shared by several SKUs within a category."""
    return name_collisions(read_table(spark, source_dir, "product_inventory"))


def export_products_json(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the product list as JSON records (one object per line) and read them back typed."""
    out = output_dir or new_work_dir(spark, "products_json")
    write_json(read_table(spark, source_dir, "product_inventory"), out)
    return read_json(spark, out, PRODUCT_INVENTORY)


# ------------------------------------------------------------ oracle SQL

REVENUE_BY_CATEGORY_SQL = """
SELECT p.category AS product_category, p.name AS product_name, strftime(o.sale_date, '%Y-%m') AS sales_month,
       CAST(SUM(o.quantity) AS BIGINT) AS total_units_sold, SUM(o.quantity * p.unit_price) AS total_revenue_usd,
       COUNT(DISTINCT o.customer_id) AS distinct_customers
FROM retail_orders o JOIN product_inventory p ON o.product_sku = p.sku
WHERE p.is_active
GROUP BY ALL
ORDER BY total_revenue_usd DESC NULLS LAST
"""

LOAD_RAW_LAYER_SQL = """
SELECT (SELECT COUNT(order_id) FROM retail_orders) AS orders_loaded,
       (SELECT COUNT(sku) FROM product_inventory) AS products_loaded
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT product_category, sales_month, product_name, total_revenue_usd, total_units_sold,
       CAST(ROW_NUMBER() OVER (PARTITION BY product_category, sales_month
                               ORDER BY total_revenue_usd DESC NULLS LAST, product_name) AS INTEGER) AS rank
FROM ({REVENUE_BY_CATEGORY_SQL}) QUALIFY rank <= 3
"""

DROPPED_SALES_SQL = """
WITH p AS (SELECT DISTINCT sku, is_active FROM product_inventory),
r AS (
  SELECT CASE WHEN p.sku IS NULL THEN 'unknown_sku' WHEN NOT p.is_active THEN 'inactive'
              WHEN p.is_active IS NULL THEN 'activity_unknown' END AS reason,
         strftime(o.sale_date, '%Y-%m') AS sales_month, o.quantity
  FROM retail_orders o LEFT JOIN p ON o.product_sku = p.sku)
SELECT reason, sales_month, COUNT(*) AS rows, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

CUSTOMER_MONTHLY_SQL = """
WITH p AS (SELECT DISTINCT sku, unit_price FROM product_inventory WHERE is_active)
SELECT o.customer_id, strftime(o.sale_date, '%Y-%m') AS sales_month, COUNT(*) AS orders,
       CAST(SUM(o.quantity) AS BIGINT) AS units, SUM(o.quantity * p.unit_price) AS revenue,
       COUNT(DISTINCT o.product_sku) AS skus
FROM retail_orders o JOIN p ON o.product_sku = p.sku
WHERE o.customer_id IS NOT NULL
GROUP BY ALL
"""

NAME_COLLISIONS_SQL = """
SELECT category, name, COUNT(DISTINCT sku) AS skus, COUNT(DISTINCT sku) FILTER (WHERE is_active) AS active_skus
FROM product_inventory GROUP BY ALL HAVING COUNT(DISTINCT sku) > 1
"""

EXPORT_PRODUCTS_JSON_SQL = "SELECT * FROM product_inventory"
