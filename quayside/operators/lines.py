"""Order-line helpers shared by the lake jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import clean_order_status

ORDER_KEY = "order_id"

#: Lines that one task deduplicates; their hash tables take some hundred bytes a line.
LINES_PER_TASK = 500_000


def distinct_lines_by_order(order_lines: DataFrame, *columns: str) -> DataFrame:
    """Repeated order lines taken once, hash-partitioned by ``order_id``.

    A line is identified by its order and item, so only these and the named
    ``columns`` are read and shuffled.
    Deduplicating on every column needs rows clustered by all columns, which
    hash partitioning on ``order_id`` already provides.  So one shuffle serves
    both the deduplication and any later aggregation by order (or by any key
    set that contains ``order_id``), instead of one shuffle for each.

    The lines are counted first, since the number of tasks follows from it.  Left to
    Spark, partitions are merged by their compressed size, which says little about the
    memory that the lines take.
    """
    spark = order_lines.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, -(-order_lines.count() // LINES_PER_TASK))
    return order_lines.select(ORDER_KEY, "item_id", *columns).repartition(tasks, ORDER_KEY).dropDuplicates()


def clean_orders(order_lines: DataFrame) -> DataFrame:
    """Cleaned order lines: (order_id, customer_id, order_status, total, ds).

    Keeps rows whose total is present and not negative (zero kept), maps the
    status to shipped, pending, cancelled or other, and copies ids, total and
    day unchanged.  Repeated rows stay repeated.
    """
    return (order_lines
            .where(F.col("total") >= 0)
            .select(F.col("order_id").cast("long").alias("order_id"),
                    F.col("customer_id").cast("long").alias("customer_id"),
                    clean_order_status("order_status").alias("order_status"),
                    F.col("total").cast("double").alias("total"),
                    F.col("ds").cast("date").alias("ds")))
