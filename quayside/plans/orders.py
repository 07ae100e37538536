"""Lake order-line jobs: cleaning, checks, daily aggregates and publishing.

``order_lines`` holds one row per item of an order, delivered in daily
files.  Its ``total`` is a *running* total over the order's lines, so summing
it (``gross``) over-counts order value by design: items of 10, 20 and 30 give
totals 10, 30 and 60, ``orders`` (lines) 3 and ``gross`` 100.  Only
``orders_monthly_publish`` and the jobs built on ``clean_orders`` read cleaned
lines; the daily reports read raw lines, dirty statuses and all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import (CLEAN_ORDER_STATUSES, cents, clean_order_status, is_one_of,
                                        month_label, sum_money)
from quayside.operators.calendar import as_date, date_spine
from quayside.operators.lines import clean_orders
from quayside.operators.quality import enforce, rule_counts
from quayside.session import new_work_dir, table_path
from quayside.sinks.catalog import ensure_layer, load_typed_table, store_by_key
from quayside.sinks.files import write_parquet
from quayside.sinks.named import write_named_files
from quayside.sources.footers import extent
from quayside.sources.schemas import DIM_CUSTOMER, ORDER_LINES
from quayside.sources.tables import read_table

KEYED_LAYER = "keyed_layer"

ORDER_CHECKS = ["neg_totals", "bad_status"]


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_lines")


def order_check_rules(df: DataFrame) -> dict:
    return {"neg_totals": F.col("total") < 0,
            "bad_status": ~F.col("order_status").isin(CLEAN_ORDER_STATUSES)}


def check_orders(df: DataFrame) -> DataFrame:
    """One row: rows_total, neg_totals (total < 0), bad_status (not one of the four clean values).

    NULL totals and NULL statuses break no rule.
    """
    return rule_counts(df, order_check_rules(df), row_count="rows_total")


def quarantine_orders(order_lines: DataFrame) -> DataFrame:
    """Raw lines that cleaning drops, all columns plus reason (missing_total, negative_total)."""
    return (order_lines.where(F.col("total").isNull() | (F.col("total") < 0))
            .withColumn("reason", F.when(F.col("total").isNull(), F.lit("missing_total"))
                        .otherwise(F.lit("negative_total"))))


def daily_status_totals(lines: DataFrame) -> DataFrame:
    """(ds, order_status, orders, gross): lines and summed running totals per day and status."""
    return (lines.groupBy("ds", "order_status")
            .agg(F.count(F.lit(1)).alias("orders"), sum_money("total").alias("gross")))


def publish_monthly(order_lines: DataFrame, output_dir: str, staging_dir: str) -> DataFrame:
    """Validate cleaned lines, then write one ZSTD Parquet output per calendar month.

    The raw lines are scanned once: cleaning, the daily aggregate and the
    per-group rule counts are one job whose small result is staged first.  The
    gate reads the staged aggregate and fails (nothing published) on empty
    input, a negative total or a status outside the clean four.  Each month
    is one file ``orders_YYYY-MM.parquet`` sorted by ds and status; a rerun
    replaces only the months present in its input.
    """
    spark = order_lines.sparkSession
    daily = (clean_orders(order_lines).groupBy("ds", "order_status")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum(cents("total")).alias("gross_cents"),
                  F.count_if(F.col("total") < 0).alias("neg_totals")))
    write_parquet(daily, staging_dir)
    staged = spark.read.parquet(staging_dir)
    counts = staged.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("rows_total"),
        F.coalesce(F.sum("neg_totals"), F.lit(0)).alias("neg_totals"),
        F.coalesce(F.sum(F.when(~is_one_of("order_status", CLEAN_ORDER_STATUSES), F.col("orders"))),
                   F.lit(0)).alias("bad_status")).first()
    enforce(counts, ORDER_CHECKS, row_count="rows_total")

    daily = staged.select("ds", "order_status", "orders", (F.col("gross_cents") / F.lit(100.0)).alias("gross"))
    write_named_files(daily, F.concat(F.lit("orders_"), month_label("ds")), output_dir, "parquet", order_by=["ds", "order_status"])
    return spark.read.parquet(f"{output_dir}/orders_*.parquet")


def republish_month(order_lines: DataFrame, month: str, output_dir: str, staging_dir: str) -> DataFrame:
    """Publish one month ('YYYY-MM') of the lines again; other published months stay as they are.

    The month is a range of ``ds``, which Parquet uses to skip other days.  Returns all
    published months.
    """
    first = F.lit(as_date(f"{month}-01"))
    return publish_monthly(order_lines.where((F.col("ds") >= first) & (F.col("ds") < F.add_months(first, 1))), output_dir, staging_dir)


def customer_daily(order_lines: DataFrame) -> DataFrame:
    """Per (customer_id, ds): raw line count, summed and mean running total."""
    return (order_lines.groupBy("customer_id", "ds")
            .agg(F.count(F.lit(1)).alias("orders"), sum_money("total").alias("gross"),
                 (sum_money("total") / F.count("total")).alias("avg_ticket")))


def gross_by_dimension_segment(order_lines: DataFrame, dim_customer: DataFrame,
                               start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Summed running totals per (ds, customer_id) with the dimension's segment.

    Lines of the window (both ends included) are aggregated per customer and
    day before the join, so a customer with a large share of all lines sends
    one row per day to the join.  Customers missing from the dimension drop out.
    """
    window = order_lines.where(F.col("ds").between(F.lit(as_date(start)), F.lit(as_date(end))))
    per_day = (window.where(F.col("customer_id").isNotNull())
               .groupBy("ds", "customer_id")
               .agg(F.sum(cents("total")).alias("gross_cents")))
    return (per_day.join(dim_customer.select("customer_id", "segment"), "customer_id")
            .select("ds", "customer_id", "segment", (F.col("gross_cents") / F.lit(100.0)).alias("gross")))


def line_counts(order_lines: DataFrame, since: str | dt.date) -> DataFrame:
    """One row: all lines, and lines with ds on or after ``since``, in one pass."""
    return order_lines.agg(F.count(F.lit(1)).alias("total_rows"),
                           F.count_if(F.col("ds") >= F.lit(as_date(since))).alias("rows_since"))


def status_mapping(order_lines: DataFrame) -> DataFrame:
    """Each raw status with its clean value, its line count and how many lines cleaning drops."""
    return (order_lines.groupBy(F.col("order_status").alias("raw_status"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.coalesce(F.col("total") < 0, F.lit(True))).alias("dropped_lines"))
            .select("raw_status", clean_order_status("raw_status").alias("clean_status"),
                    "lines", "dropped_lines"))


def months_present(clean: DataFrame) -> DataFrame:
    """Distinct calendar months ('YYYY-MM') of the cleaned lines, ascending."""
    return clean.select(month_label("ds").alias("month")).distinct().orderBy("month")


def duplicates_per_day(order_lines: DataFrame) -> DataFrame:
    """Per ds: rows, distinct rows (every column equal, NULL equal to NULL) and repeats."""
    per_row = order_lines.groupBy(*order_lines.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("ds")
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def late_arrivals(order_lines: DataFrame) -> DataFrame:
    """Per ds: lines, lines arriving more than one calendar day late, and the longest delay."""
    delay = F.datediff(F.to_date("arrived_at"), F.col("ds"))
    return (order_lines.groupBy("ds")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(delay > 1).alias("late_lines"),
                 F.max(delay).alias("max_delay_days")))


def day_line_counts(order_lines: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Every calendar day of [start, end] with its raw line count (0 when none) and a gap flag."""
    spark = order_lines.sparkSession
    first, last = as_date(start), as_date(end)
    counts = (order_lines.where(F.col("ds").between(F.lit(first), F.lit(last)))
              .groupBy("ds").agg(F.count(F.lit(1)).alias("lines")))
    return (date_spine(spark, first, last).join(counts, "ds", "left")
            .select("ds", F.coalesce(F.col("lines"), F.lit(0)).alias("lines"))
            .withColumn("is_gap", F.col("lines") == 0))


# ---------------------------------------------------------------- runners

def orders_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order lines: typed ids, four-value status, missing or negative totals dropped."""
    return clean_orders(_lines(spark, source_dir))


def orders_clean_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write cleaned lines and quarantined lines to separate folders; return the quarantine."""
    out = output_dir or new_work_dir(spark, "orders_clean_quarantine")
    lines = _lines(spark, source_dir)
    write_parquet(clean_orders(lines), f"{out}/clean")
    write_parquet(quarantine_orders(lines), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def check_orders_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order checks on raw lines: rows, negative totals and statuses outside the clean four."""
    return check_orders(_lines(spark, source_dir))


def orders_monthly_publish(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validated daily status counts and summed totals, one compressed Parquet output per month."""
    work = new_work_dir(spark, "orders_monthly_publish")
    return publish_monthly(_lines(spark, source_dir), output_dir or f"{work}/out", f"{work}/staging")


def distinct_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar months present in the cleaned lines, in order: the monthly outputs to publish."""
    return months_present(clean_orders(_lines(spark, source_dir)))


def status_mapping_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each raw order status maps to a clean one, with line and dropped-line counts."""
    return status_mapping(_lines(spark, source_dir))


def customer_daily_features(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the customer-day features partitioned by ds (one folder per day) and read them back.

    The ``rebalance`` hint lets adaptive execution size the write tasks, so a
    busy day is split over several files and quiet days share tasks.
    """
    out = output_dir or new_work_dir(spark, "customer_daily_features")
    features = customer_daily(_lines(spark, source_dir)).hint("rebalance", "ds")
    write_parquet(features, out, partition_by=["ds"])
    return (spark.read.schema("customer_id long, orders long, gross double, avg_ticket double, ds date")
            .parquet(out).select("customer_id", "ds", "orders", "gross", "avg_ticket"))


def gross_by_segment(spark: SparkSession, source_dir: str, start: str = "2025-10-01", end: str = "2025-10-15",
                     output_dir: str | None = None) -> DataFrame:
    """Summed running totals per day, customer and dimension segment over a date window, written as Parquet."""
    out = output_dir or new_work_dir(spark, "gross_by_segment")
    result = gross_by_dimension_segment(_lines(spark, source_dir), read_table(spark, source_dir, "dim_customer"),
                                        start, end)
    write_parquet(result, out)
    return spark.read.parquet(out)


def gross_by_segment_keyed(spark: SparkSession, source_dir: str, start: str = "2025-10-01", end: str = "2025-10-15",
                           buckets: int = 64) -> DataFrame:
    """The figures of ``gross_by_segment`` from tables stored by customer, over which such reports need no shuffle.

    Stored are each customer's daily totals, of which even the largest customer has few.
    """
    root = new_work_dir(spark, "keyed_tables")
    ensure_layer(spark, KEYED_LAYER, f"{root}/{KEYED_LAYER}")
    totals = _lines(spark, source_dir).where("customer_id is not null").groupBy("customer_id", "ds").agg(sum_money("total").alias("total"))
    store_by_key(totals, f"{KEYED_LAYER}.customer_days", "customer_id", root, buckets)
    store_by_key(read_table(spark, source_dir, "dim_customer"), f"{KEYED_LAYER}.dim_customer", "customer_id", root, buckets)
    return gross_by_dimension_segment(spark.table(f"{KEYED_LAYER}.customer_days"), spark.table(f"{KEYED_LAYER}.dim_customer"), start, end)


def lake_extent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of raw lines and their first and last day, from the file footers alone."""
    return extent(spark, table_path(source_dir, "order_lines"), "ds")


def scan_counts(spark: SparkSession, source_dir: str, since: str = "2023-10-03") -> DataFrame:
    """All raw lines, and lines on or after a cutoff day, counted in one pass."""
    return line_counts(_lines(spark, source_dir), since)


def daily_status_backfill(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Recompute and overwrite the full daily (ds, raw status) aggregate."""
    out = output_dir or new_work_dir(spark, "daily_status_backfill")
    write_parquet(daily_status_totals(_lines(spark, source_dir)), out)
    return spark.read.parquet(out)


def duplicate_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order day: lines, distinct lines and exact repeats."""
    return duplicates_per_day(_lines(spark, source_dir))


DEDUP_COLUMNS = ["order_id", "item_id", "customer_id", "customer_name", "customer_segment", "order_status",
                 "item_name", "item_price", "total", "ds", "arrived_at"]


def dedup_order_lines(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each distinct order line once and read the table back."""
    out = output_dir or new_work_dir(spark, "dedup_order_lines")
    write_parquet(_lines(spark, source_dir).distinct().select(*DEDUP_COLUMNS), out)
    return spark.read.parquet(out)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order day: lines arriving more than a day late and the longest delay."""
    return late_arrivals(_lines(spark, source_dir))


def calendar_gaps(spark: SparkSession, source_dir: str, start: str = "2025-06-01", end: str = "2025-12-31") -> DataFrame:
    """Every day of the period with its raw line count, flagging days without lines."""
    return day_line_counts(_lines(spark, source_dir), start, end)


def load_order_lines_table(spark: SparkSession, source_dir: str, table: str = "lake.order_lines",
                           root: str | None = None) -> DataFrame:
    """Drop, recreate and bulk-load the typed order-lines table; read it back."""
    root = root or new_work_dir(spark, "lake_tables")
    layer = table.split(".")[0]
    ensure_layer(spark, layer, f"{root}/{layer}")
    location = load_typed_table(_lines(spark, source_dir), table, ORDER_LINES, root)
    return spark.read.schema(ORDER_LINES).parquet(location)


def load_customer_dimension(spark: SparkSession, source_dir: str, table: str = "lake.dim_customer",
                            root: str | None = None) -> DataFrame:
    """Load the dimension into a typed table, enforcing its primary key; read it back."""
    root = root or new_work_dir(spark, "lake_tables")
    layer = table.split(".")[0]
    ensure_layer(spark, layer, f"{root}/{layer}")
    location = load_typed_table(read_table(spark, source_dir, "dim_customer"), table, DIM_CUSTOMER, root,
                                primary_key="customer_id")
    return spark.read.schema(DIM_CUSTOMER).parquet(location)


# ------------------------------------------------------------ oracle SQL

_GROSS = "SUM(CAST(ROUND(total * 100) AS BIGINT)) / 100.0"
_CLEAN_STATUS = """CASE WHEN order_status ILIKE 'shipp%' THEN 'shipped'
            WHEN order_status ILIKE 'pend%' THEN 'pending'
            WHEN order_status ILIKE 'canc%' THEN 'cancelled' ELSE 'other' END"""

ORDERS_CLEAN_SQL = f"""
SELECT order_id, customer_id, {_CLEAN_STATUS} AS order_status, total, ds
FROM order_lines WHERE total IS NOT NULL AND total >= 0
"""

ORDERS_CLEAN_QUARANTINE_SQL = """
SELECT *, CASE WHEN total IS NULL THEN 'missing_total' ELSE 'negative_total' END AS reason
FROM order_lines WHERE total IS NULL OR total < 0
"""

CHECK_ORDERS_RAW_SQL = """
SELECT COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE total < 0) AS neg_totals,
       COUNT(*) FILTER (WHERE order_status NOT IN ('shipped', 'pending', 'cancelled', 'other')) AS bad_status
FROM order_lines
"""

ORDERS_MONTHLY_PUBLISH_SQL = f"""
SELECT ds, order_status, COUNT(*) AS orders, {_GROSS} AS gross
FROM ({ORDERS_CLEAN_SQL}) GROUP BY ALL
"""

DISTINCT_MONTHS_SQL = f"""
SELECT DISTINCT strftime(ds, '%Y-%m') AS month FROM ({ORDERS_CLEAN_SQL}) ORDER BY month
"""

STATUS_MAPPING_AUDIT_SQL = f"""
SELECT order_status AS raw_status, {_CLEAN_STATUS} AS clean_status, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE total IS NULL OR total < 0) AS dropped_lines
FROM order_lines GROUP BY order_status
"""

CUSTOMER_DAILY_FEATURES_SQL = f"""
SELECT customer_id, ds, COUNT(*) AS orders, {_GROSS} AS gross, {_GROSS} / COUNT(total) AS avg_ticket
FROM order_lines GROUP BY ALL
"""

GROSS_BY_SEGMENT_SQL = f"""
SELECT o.ds, o.customer_id, d.segment, SUM(CAST(ROUND(o.total * 100) AS BIGINT)) / 100.0 AS gross
FROM order_lines o JOIN dim_customer d USING (customer_id)
WHERE o.ds BETWEEN DATE '2025-10-01' AND DATE '2025-10-15'
GROUP BY ALL
"""

SCAN_COUNTS_SQL = """
SELECT COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE ds >= DATE '2023-10-03') AS rows_since FROM order_lines
"""

DAILY_STATUS_BACKFILL_SQL = f"""
SELECT ds, order_status, COUNT(*) AS orders, {_GROSS} AS gross FROM order_lines GROUP BY ALL
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT ds, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated_rows
FROM (SELECT *, COUNT(*) AS n FROM order_lines GROUP BY ALL) GROUP BY ds
"""

DEDUP_ORDER_LINES_SQL = f"""
SELECT DISTINCT {', '.join(DEDUP_COLUMNS)} FROM order_lines
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT ds, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE CAST(arrived_at AS DATE) - ds > 1) AS late_lines,
       CAST(MAX(CAST(arrived_at AS DATE) - ds) AS INTEGER) AS max_delay_days
FROM order_lines GROUP BY ds
"""

CALENDAR_GAPS_SQL = """
SELECT CAST(d.ds AS DATE) AS ds, COUNT(o.ds) AS lines, COUNT(o.ds) = 0 AS is_gap
FROM generate_series(DATE '2025-06-01', DATE '2025-12-31', INTERVAL 1 DAY) d(ds)
LEFT JOIN order_lines o ON o.ds = CAST(d.ds AS DATE)
GROUP BY d.ds
"""

LOAD_ORDER_LINES_TABLE_SQL = "SELECT * FROM order_lines"
LOAD_CUSTOMER_DIMENSION_SQL = "SELECT * FROM dim_customer"

LAKE_EXTENT_SQL = "SELECT COUNT(*) AS rows, MIN(ds) AS first, MAX(ds) AS last FROM order_lines"
