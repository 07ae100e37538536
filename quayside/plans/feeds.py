"""Catch-up runs of the streaming jobs, as scheduled or started by hand.

Each run takes in the order-line files that landed since the last run with the same
``work_dir``, then stops and returns the job's table.  ``quayside.streaming.orders`` has the
jobs themselves, which can also run all the time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.streaming import orders as streams
from quayside.streaming.sources import order_line_stream


def _updated(spark: SparkSession, landing_dir: str, work_dir: str, build: Callable, table: Callable) -> DataFrame:
    updates = table(f"{work_dir}/table")
    streams.await_caught_up(streams.start_update_query(build(order_line_stream(spark, landing_dir)), updates, f"{work_dir}/checkpoint"))
    return updates.current(spark)


def feed_daily_status_counts(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Lines and summed totals per day and raw status, with all lines that have landed."""
    return _updated(spark, landing_dir, work_dir, streams.daily_status_counts, streams.daily_status_table)


def feed_customer_days(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Customer-day features, with all lines that have landed."""
    return _updated(spark, landing_dir, work_dir, streams.customer_day_features, streams.customer_day_table)


def feed_arrival_hours(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Lines and revenue per hour of arrival, with all lines that have landed."""
    return _updated(spark, landing_dir, work_dir, streams.arrival_hourly, streams.arrival_hourly_table)


def feed_final_days(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Days whose lateness cutoff has passed, each appended once."""
    streams.await_caught_up(streams.start_final_days_query(order_line_stream(spark, landing_dir), f"{work_dir}/table", f"{work_dir}/checkpoint"))
    return streams.read_final_days(spark, f"{work_dir}/table")


def feed_distinct_lines(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """All landed lines, exact copies once."""
    streams.await_caught_up(streams.start_distinct_query(order_line_stream(spark, landing_dir), f"{work_dir}/table", f"{work_dir}/checkpoint"))
    return streams.read_distinct_lines(spark, f"{work_dir}/table")
