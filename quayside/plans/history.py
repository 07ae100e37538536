"""What held for a customer at a given time: segment periods, and the running value of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.columns import cents
from quayside.operators.lines import distinct_lines_by_order
from quayside.operators.running import running_totals
from quayside.session import new_work_dir
from quayside.sinks.files import write_parquet
from quayside.sources.tables import read_table


def segment_periods(order_lines: DataFrame) -> DataFrame:
    """(customer_id, segment, valid_from, valid_to): the periods in which a customer kept a segment.

    A day's segment is that of its line that arrived last, ties to the smallest text.  Days
    in a row with one segment form a period, whatever the gaps between them.  It ends the day
    before the next one starts; the last stays open (null).  The lines are first reduced to
    one row for each customer and day, so even the largest customer has no more rows than
    the calendar has days.
    """
    age = F.lit("2100-01-01 00:00:00").cast("timestamp_ntz") - F.col("arrived_at")  # smaller: arrived later
    daily = (order_lines.where("customer_id is not null and customer_segment is not null").groupBy("customer_id", "ds")
             .agg(F.min(F.struct(age.alias("age"), "customer_segment"))["customer_segment"].alias("segment")))
    days = Window.partitionBy("customer_id").orderBy("ds")
    starts = daily.withColumn("before", F.lag("segment").over(days)).where("before is null or before <> segment")
    return starts.select("customer_id", "segment", F.col("ds").alias("valid_from"), F.date_sub(F.lead("ds").over(days), 1).alias("valid_to"))


def with_valid_segment(order_lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Each distinct line with the segment that ``periods`` holds for its customer on its day, and that period's ends.

    The periods are looked up once for each customer and day.  The lines then join on both,
    so a customer with very many lines is spread over as many keys as they have days.
    """
    lines = distinct_lines_by_order(order_lines, "customer_id", "ds")
    days = order_lines.where("customer_id is not null").select("customer_id", "ds").distinct()
    held = (days.join(periods, "customer_id").where("ds >= valid_from and (valid_to is null or ds <= valid_to)")
            .select("customer_id", "ds", "segment", "valid_from", "valid_to"))
    return lines.join(held, ["customer_id", "ds"], "left").select("order_id", "item_id", "customer_id", "ds", "segment", "valid_from", "valid_to")


def running_order_value(order_lines: DataFrame) -> DataFrame:
    """Every order with its number among its customer's, the value so far, and the days since the one before."""
    per_order = (distinct_lines_by_order(order_lines, "customer_id", "ds", "item_price").groupBy("order_id")
                 .agg(F.min("customer_id").alias("customer_id"), F.min("ds").alias("ds"), F.sum(cents("item_price")).alias("order_cents"))
                 .where("customer_id is not null"))
    run = running_totals(per_order, ["customer_id"], ["ds", "order_id"], {"order_number": F.lit(1), "running_cents": F.col("order_cents")},
                         previous={"previous_ds": "ds"})
    return run.select("customer_id", "order_id", "ds", "order_number", (F.col("order_cents") / F.lit(100.0)).alias("order_value"),
                      (F.col("running_cents") / F.lit(100.0)).alias("running_value"), F.datediff("ds", "previous_ds").alias("days_since_previous"))


# ---------------------------------------------------------------- runners

def order_segment_as_of(spark: SparkSession, source_dir: str, history_dir: str | None = None) -> DataFrame:
    """Write the customers' segment history as a table, and give every line the segment valid on its day."""
    lines = read_table(spark, source_dir, "order_lines")
    out = history_dir or f"{new_work_dir(spark, 'segment_history')}/periods"
    write_parquet(segment_periods(lines), out)
    return with_valid_segment(lines, spark.read.parquet(out))


def customer_running_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each customer's value grew, order by order."""
    return running_order_value(read_table(spark, source_dir, "order_lines"))


# ------------------------------------------------------------ reference SQL

ORDER_SEGMENT_AS_OF_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
daily AS (SELECT customer_id, ds, customer_segment AS segment FROM l WHERE customer_id IS NOT NULL AND customer_segment IS NOT NULL
          QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, ds ORDER BY arrived_at DESC, customer_segment) = 1),
starts AS (SELECT * FROM daily QUALIFY LAG(segment) OVER (PARTITION BY customer_id ORDER BY ds) IS DISTINCT FROM segment),
periods AS (SELECT customer_id, segment, ds AS valid_from, LEAD(ds) OVER (PARTITION BY customer_id ORDER BY ds) - 1 AS valid_to FROM starts)
SELECT l.order_id, l.item_id, l.customer_id, l.ds, p.segment, p.valid_from, p.valid_to
FROM l LEFT JOIN periods p ON l.customer_id = p.customer_id AND l.ds >= p.valid_from AND (p.valid_to IS NULL OR l.ds <= p.valid_to)
"""

CUSTOMER_RUNNING_VALUE_SQL = """
WITH o AS (SELECT order_id, MIN(customer_id) AS customer_id, MIN(ds) AS ds, SUM(CAST(ROUND(item_price * 100) AS BIGINT)) AS cents
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id HAVING MIN(customer_id) IS NOT NULL)
SELECT customer_id, order_id, ds, ROW_NUMBER() OVER w AS order_number, cents / 100.0 AS order_value,
       SUM(cents) OVER w / 100.0 AS running_value, CAST(ds - LAG(ds) OVER w AS INTEGER) AS days_since_previous
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY ds, order_id)
"""
