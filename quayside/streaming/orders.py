"""Streaming jobs over raw order lines as they arrive.

Every job takes a streaming DataFrame of order lines (``order_line_stream``)
and starts a ``StreamingQuery`` whose checkpoint folder holds the source
progress and the operator state, so stopping and restarting it neither loses
nor repeats rows.  The aggregating jobs run in update mode: after each
micro-batch only the groups it changed are written, as complete current
values, to an ``UpdateTable``.

Lines are raw: statuses are uncleaned and ``total`` is the running total over
an order's lines, so ``gross`` over-counts order value by design, exactly as
the batch daily reports do.

``final_days`` instead appends each day once, when no later line can count for it any more.

State size: ``daily_status_counts`` and ``late_cutoff_counts`` keep one row
per day (and status) and ``arrival_hourly`` one row per hour.  The distinct lines
need no state: a batch is compared with what was written for its arrival days.
``customer_day_features`` keeps one row per customer and day, since late lines
may update it; run it with the RocksDB state store (``session.STREAMING_CONF``),
which keeps state on local disk instead of the executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.columns import cents, event_time, sum_cents, sum_money, wall_clock
from quayside.plans.orders import DEDUP_COLUMNS
from quayside.sources.schemas import ORDER_LINES
from quayside.sources.tables import read_parquet_or_empty
from quayside.streaming.sinks import UpdateTable

DAILY_STATUS = T.StructType([T.StructField("ds", T.DateType()), T.StructField("order_status", T.StringType()),
                             T.StructField("orders", T.LongType()), T.StructField("gross", T.DoubleType())])
CUSTOMER_DAY = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("ds", T.DateType()),
                             T.StructField("orders", T.LongType()), T.StructField("gross", T.DoubleType()),
                             T.StructField("avg_ticket", T.DoubleType())])
ARRIVAL_HOURLY = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                               T.StructField("window_end", T.TimestampNTZType()),
                               T.StructField("lines", T.LongType()), T.StructField("revenue", T.DoubleType())])
FINAL_DAYS = T.StructType([T.StructField("ds", T.DateType()), T.StructField("lines", T.LongType()),
                           T.StructField("revenue", T.DoubleType())])
LATE_CUTOFF = T.StructType([T.StructField("ds", T.DateType()), T.StructField("lines", T.LongType()),
                            T.StructField("revenue", T.DoubleType()), T.StructField("dropped", T.LongType())])

CATCH_UP = {"availableNow": True}
_EVENT_TIME = "_event_time"
_ARRIVAL_DAY, _BATCH = "arrival_day", "batch"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"  # Spark's name for the folder of a NULL partition value
_WRITTEN_LINES = T.StructType([*ORDER_LINES.fields, T.StructField(_BATCH, T.LongType()), T.StructField(_ARRIVAL_DAY, T.DateType())])


# ------------------------------------------------------------ transformations

def daily_status_counts(lines: DataFrame) -> DataFrame:
    """Per (ds, raw order_status): lines and summed running totals, late lines in their own day.

    A line updates its day however late it arrives; the state holds one row per
    day and status ever seen.
    """
    return (lines.groupBy("ds", "order_status")
            .agg(F.count(F.lit(1)).alias("orders"), sum_money("total").alias("gross"))
            .select("ds", "order_status", "orders", "gross"))


def customer_day_features(lines: DataFrame) -> DataFrame:
    """Per (customer_id, ds), NULL customer its own group: lines, summed and mean running total.

    Every customer-day stays in the state, so that any late line updates it.
    """
    return (lines.groupBy("customer_id", "ds")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(cents("total")).alias("_gross_cents"),
                 F.count("total").alias("_totals"))
            .select("customer_id", "ds", "orders", (F.col("_gross_cents") / F.lit(100.0)).alias("gross"),
                    (F.col("_gross_cents") / F.lit(100.0) / F.col("_totals")).alias("avg_ticket")))


def arrival_hourly(lines: DataFrame) -> DataFrame:
    """Lines and item revenue per one-hour window of arrival time, aligned to whole wall-clock hours.

    Every window stays open, so a line counts however late it comes in; the state
    is one row per hour.
    """
    timed = lines.withColumn(_EVENT_TIME, event_time("arrived_at"))
    return (timed.groupBy(F.window(_EVENT_TIME, "1 hour").alias("_window"))
            .agg(F.count(F.lit(1)).alias("lines"), sum_money("item_price").alias("revenue"))
            .select(wall_clock("_window.start").alias("window_start"),
                    wall_clock("_window.end").alias("window_end"), "lines", "revenue"))


def late_cutoff_counts(lines: DataFrame, allowed_lateness_days: int = 3) -> DataFrame:
    """Per ds: lines arriving before midnight at the start of ds + ``allowed_lateness_days``, their
    item revenue, and the lines of that day that came too late (``dropped``).

    The acceptance rule depends only on a line's own ds and arrival time, so
    the counted lines and revenue of a day cannot change once its cutoff has
    passed; only ``dropped`` keeps counting stragglers.
    """
    cutoff = F.date_add("ds", allowed_lateness_days).cast("timestamp_ntz")
    on_time = F.col("arrived_at") < cutoff
    return (lines.groupBy("ds")
            .agg(F.count_if(on_time).alias("lines"),
                 sum_cents(F.when(on_time, cents("item_price"))).alias("revenue"),
                 F.count_if(~on_time).alias("dropped")))


def final_days(lines: DataFrame, allowed_lateness_days: int = 3) -> DataFrame:
    """Per ds: lines and item revenue as in ``late_cutoff_counts``, emitted once the day's cutoff has passed.

    The watermark is the latest arrival so far.  A day's lines are gathered in the window
    of arrival times that ends at its cutoff; in append mode such a window is emitted when
    the watermark reaches its end, and never again.  The windows start a day before the
    order day, so a line stamped earlier than that does not count.  The state holds one row
    for each day that is still open.  Lines must come in order of arrival from batch to batch.
    """
    cutoff = event_time(F.date_add("ds", allowed_lateness_days).cast("timestamp_ntz"))
    timed = lines.select("ds", "item_price", event_time("arrived_at").alias(_EVENT_TIME)).withWatermark(_EVENT_TIME, "0 seconds")
    windowed = timed.withColumn("_window", F.window(_EVENT_TIME, f"{allowed_lateness_days + 1} days", "1 day"))
    return (windowed.where(F.col("_window.end") == cutoff).groupBy("_window", "ds")
            .agg(F.count(F.lit(1)).alias("lines"), sum_money("item_price").alias("revenue")).select("ds", "lines", "revenue"))


# ------------------------------------------------------------------ queries

def start_update_query(aggregate: DataFrame, table: UpdateTable, checkpoint_dir: str,
                       trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Run an aggregation in update mode, storing each batch's changed groups in ``table``."""
    writer = (aggregate.writeStream.outputMode("update").foreachBatch(table.write_batch)
              .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or CATCH_UP)))
    return (writer.queryName(name) if name else writer).start()


def start_final_days_query(lines: DataFrame, output_dir: str, checkpoint_dir: str, allowed_lateness_days: int = 3,
                           trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append each day of ``final_days`` to ``output_dir`` once it is final."""
    writer = (final_days(lines, allowed_lateness_days).writeStream.outputMode("append").format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir).trigger(**(trigger or CATCH_UP)))
    return (writer.queryName(name) if name else writer).start()


def start_distinct_query(lines: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                         name: str | None = None) -> StreamingQuery:
    """Write each line the first time that a line equal in every column arrives, in whatever order.

    Copies share their arrival time, so a batch is compared only with the lines
    written earlier for its own arrival days.  Only the folders of these days are
    listed and read; without any, the batch is written as it is.  Each batch has a
    folder of its own, which a replay of the batch overwrites.
    """
    columns = ORDER_LINES.fieldNames()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*columns).distinct().withColumn(_ARRIVAL_DAY, F.to_date("arrived_at")).persist()
        days = [r[0] for r in rows.select(_ARRIVAL_DAY).distinct().collect()]  # bounded by the calendar
        folders = ",".join(str(day or _NULL_FOLDER) for day in days or [None])
        earlier = read_parquet_or_empty(spark, f"{output_dir}/{_BATCH}=*/{_ARRIVAL_DAY}={{{folders}}}", _WRITTEN_LINES, base_path=output_dir)
        new = rows
        if earlier.inputFiles():
            same = F.lit(True)
            for c in columns:
                same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
            new = rows.alias("new").join(earlier.where(F.col(_BATCH) < batch_id).alias("old"), same, "left_anti")
        # Else every task would write a file into nearly every folder.
        (new.hint("rebalance", _ARRIVAL_DAY).write.mode("overwrite").partitionBy(_ARRIVAL_DAY)
         .option("compression", "zstd").option("partitionOverwriteMode", "static").parquet(f"{output_dir}/{_BATCH}={batch_id}"))
        rows.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir).trigger(**(trigger or CATCH_UP))
    return (writer.queryName(name) if name else writer).start()


def await_caught_up(query: StreamingQuery) -> None:
    """Wait for a catch-up (available-now) query to finish; raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def daily_status_table(path: str) -> UpdateTable:
    return UpdateTable(path, DAILY_STATUS, ["ds", "order_status"])


def customer_day_table(path: str) -> UpdateTable:
    """The customer-day feature table, laid out in one folder per ds."""
    return UpdateTable(path, CUSTOMER_DAY, ["customer_id", "ds"], partition_by=["ds"])


def arrival_hourly_table(path: str) -> UpdateTable:
    return UpdateTable(path, ARRIVAL_HOURLY, ["window_start"])


def late_cutoff_table(path: str) -> UpdateTable:
    return UpdateTable(path, LATE_CUTOFF, ["ds"])


def read_late_cutoff_counts(spark: SparkSession, table: UpdateTable) -> DataFrame:
    """Days with at least one accepted line."""
    return table.current(spark).where(F.col("lines") > 0)


def read_final_days(spark: SparkSession, output_dir: str) -> DataFrame:
    """The days that are final so far."""
    return read_parquet_or_empty(spark, output_dir, FINAL_DAYS)


def read_distinct_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """The deduplicated lines."""
    return read_parquet_or_empty(spark, output_dir, _WRITTEN_LINES).select(*DEDUP_COLUMNS)
