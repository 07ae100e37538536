"""Incremental publishing of daily order-status aggregates.

A progress marker (the newest published day) lives in a ``MarkerStore``.
Each run finds the newest raw day; if it is newer than the marker, the run
aggregates the days after the marker up to that newest day, overwrites the
single delta output, and only then advances the marker.  A stop between the
write and the marker update makes the next run publish the same delta again.

Rows are raw lines (statuses uncleaned) and ``gross`` sums running totals,
so it over-counts order value by design.  Lines that arrive after their day
has been passed by the marker are never picked up: ``missed_late_rows`` and
``catch_up`` compute exactly which, in one distributed pass instead of
replaying the runs day by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import cents, sum_cents
from quayside.operators.calendar import as_date
from quayside.plans.orders import daily_status_totals
from quayside.session import new_work_dir
from quayside.sinks.files import write_parquet
from quayside.sinks.state import MarkerStore
from quayside.sources.tables import read_parquet_or_empty, read_table

DELTA_SCHEMA = T.StructType([T.StructField("ds", T.DateType()), T.StructField("order_status", T.StringType()),
                             T.StructField("orders", T.LongType()), T.StructField("gross", T.DoubleType())])
# The marker as checked in with the published pipeline.
CHECKED_IN_MARKER = "2025-10-31"
# Marker before the first arrival day when replaying the arrivals.
REPLAY_START_MARKER = "2025-05-31"


def newest_day_after(lines: DataFrame, marker: dt.date) -> dt.date | None:
    """Newest ds later than ``marker``, or None.  The filter lets Parquet skip old row groups."""
    return lines.where(F.col("ds") > F.lit(marker)).agg(F.max("ds")).first()[0]


def detect(lines: DataFrame, marker: str | dt.date) -> DataFrame:
    """One row: the marker, the newest raw day (NULL without rows) and whether it is newer."""
    last = as_date(marker)
    return (lines.agg(F.max("ds").alias("new_max"))
            .select(F.lit(last).alias("last_ds"), "new_max",
                    F.coalesce(F.col("new_max") > F.lit(last), F.lit(False)).alias("has_new")))


def write_delta(lines: DataFrame, output_dir: str, marker: dt.date) -> dt.date | None:
    """Overwrite the delta output with days in (marker, newest]; return newest, or None (no write)."""
    newest = newest_day_after(lines, marker)
    if newest is None:
        return None
    window = lines.where((F.col("ds") > F.lit(marker)) & (F.col("ds") <= F.lit(newest)))
    write_parquet(daily_status_totals(window), output_dir)
    return newest


def publish(lines: DataFrame, output_dir: str, store: MarkerStore) -> dt.date | None:
    """One incremental run: write the delta, then advance the marker.  Returns the new marker or None."""
    newest = write_delta(lines, output_dir, store.read())
    if newest is not None:
        store.save(newest)
    return newest


def read_delta(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_parquet_or_empty(spark, output_dir, DELTA_SCHEMA).select(*DELTA_SCHEMA.fieldNames())


def arrival_totals(lines: DataFrame, start_marker: str | dt.date) -> DataFrame:
    """Lines and cents per (arrival, ds, order_status), with the marker in force when the run for that arrival day starts.

    The marker is the newest ds among lines arriving before that day (or the start
    marker).  The lines are read and grouped once; the running maximum then goes in
    one task over a table whose size the calendar bounds.  Lines without an arrival
    time were never seen by a run.
    """
    start = F.lit(as_date(start_marker))
    totals = (lines.where(F.col("arrived_at").isNotNull()).groupBy(F.to_date("arrived_at").alias("arrival"), "ds", "order_status")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum(cents("total")).alias("gross_cents")))
    before = Window.orderBy(F.unix_date("arrival")).rangeBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("marker", F.greatest(F.max("ds").over(before), start))


def catch_up(lines: DataFrame, start_marker: str | dt.date = REPLAY_START_MARKER) -> DataFrame:
    """Every delta a daily replay of ``publish`` would write, tagged with its run day.

    Replaying one run per arrival date D, run D sees lines arrived by D and
    publishes days in (marker, newest visible day].  A line arriving on A is
    published iff its ds is after the marker in force at A, and then it is
    published by run A itself: the line is visible at A and its own ds is at
    most A's newest day.  Lines with ds on or before that marker are missed.
    """
    published = arrival_totals(lines, start_marker).where(F.col("ds") > F.col("marker"))
    return published.select(F.col("arrival").alias("run_day"), "ds", "order_status", "orders",
                            (F.col("gross_cents") / F.lit(100.0)).alias("gross"))


def missed_late_rows(lines: DataFrame, start_marker: str | dt.date = REPLAY_START_MARKER) -> DataFrame:
    """Per ds: lines (and their summed totals) that the daily replay never publishes."""
    missed = arrival_totals(lines, start_marker).where(F.col("ds") <= F.col("marker"))
    return missed.groupBy("ds").agg(F.sum("orders").alias("lines"), sum_cents("gross_cents").alias("gross"))


# ---------------------------------------------------------------- runners

def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_lines")


def _seeded_store(spark: SparkSession, folder: str, marker: str | None) -> MarkerStore:
    store = MarkerStore(spark, folder)
    if marker is not None:
        store.save(as_date(marker))
    return store


def incremental_detect(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                       initial_marker: str | None = CHECKED_IN_MARKER) -> DataFrame:
    """Whether raw lines hold a day newer than the saved progress marker."""
    state = state_dir or f"{new_work_dir(spark, 'incremental')}/state"
    store = _seeded_store(spark, state, initial_marker) if state_dir is None else MarkerStore(spark, state)
    return detect(_lines(spark, source_dir), store.read())


def incremental_publish(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                        initial_marker: str | None = CHECKED_IN_MARKER) -> DataFrame:
    """One run from the checked-in marker; returns the delta it wrote (empty when nothing was new)."""
    work = work_dir or new_work_dir(spark, "incremental")
    store = _seeded_store(spark, f"{work}/state", initial_marker if work_dir is None else None)
    if publish(_lines(spark, source_dir), f"{work}/delta", store) is None:
        return spark.createDataFrame([], DELTA_SCHEMA)
    return read_delta(spark, f"{work}/delta")


def incremental_restart(spark: SparkSession, source_dir: str, initial_marker: str = CHECKED_IN_MARKER) -> DataFrame:
    """A run stopped after writing its delta, a rerun, and a third run that must change nothing."""
    work = new_work_dir(spark, "incremental_restart")
    store = _seeded_store(spark, f"{work}/state", initial_marker)
    lines = _lines(spark, source_dir)
    write_delta(lines, f"{work}/delta", store.read())          # stops before saving the marker
    newest = publish(lines, f"{work}/delta", store)             # resumes from the old marker
    if newest is None:                                          # no day was new to begin with
        return spark.createDataFrame([], DELTA_SCHEMA)
    if store.read() != newest:
        raise RuntimeError("rerun did not advance the marker")
    if publish(lines, f"{work}/delta", store) is not None:      # nothing new: a no-op
        raise RuntimeError("a run with nothing new wrote a delta")
    return read_delta(spark, f"{work}/delta")


CATCH_UP_SCHEMA = T.StructType([T.StructField("ds", T.DateType()), T.StructField("order_status", T.StringType()),
                                T.StructField("orders", T.LongType()), T.StructField("gross", T.DoubleType()),
                                T.StructField("run_day", T.DateType())])


def incremental_catch_up(spark: SparkSession, source_dir: str, start_marker: str = REPLAY_START_MARKER,
                         work_dir: str | None = None) -> DataFrame:
    """Replay one run per arrival day in a single pass; keep each run's delta under ``run_day=<day>``.

    The marker each run starts from is the one the previous runs left (see
    ``arrival_totals``); the marker after the last run is saved in the
    work folder's state, as a final run would have saved it.
    """
    work = work_dir or new_work_dir(spark, "incremental_catch_up")
    write_parquet(catch_up(_lines(spark, source_dir), start_marker).hint("rebalance", "run_day"),
                  f"{work}/deltas", partition_by=["run_day"])
    deltas = spark.read.schema(CATCH_UP_SCHEMA).parquet(f"{work}/deltas")
    store = MarkerStore(spark, f"{work}/state", default=as_date(start_marker))
    last_published = deltas.agg(F.max("ds")).first()[0]
    if last_published is not None and last_published > store.read():
        store.save(last_published)
    return deltas.select("run_day", "ds", "order_status", "orders", "gross")


def incremental_missed_late_rows(spark: SparkSession, source_dir: str,
                                 start_marker: str = REPLAY_START_MARKER) -> DataFrame:
    """Per day: lines a daily marker-based publish never picks up because they came too late."""
    return missed_late_rows(_lines(spark, source_dir), start_marker)


# ------------------------------------------------------------ oracle SQL

_GROSS = "SUM(CAST(ROUND(total * 100) AS BIGINT)) / 100.0"

INCREMENTAL_DETECT_SQL = """
SELECT DATE '2025-10-31' AS last_ds, MAX(ds) AS new_max, COALESCE(MAX(ds) > DATE '2025-10-31', false) AS has_new
FROM order_lines
"""

INCREMENTAL_PUBLISH_SQL = f"""
SELECT ds, order_status, COUNT(*) AS orders, {_GROSS} AS gross
FROM order_lines WHERE ds > DATE '2025-10-31' GROUP BY ALL
"""

_MARKERS_SQL = """
WITH l AS (SELECT *, CAST(arrived_at AS DATE) AS arrival FROM order_lines),
m AS (SELECT a.arrival,
             GREATEST(COALESCE((SELECT MAX(b.ds) FROM l b WHERE b.arrival < a.arrival), DATE '2025-05-31'),
                      DATE '2025-05-31') AS marker
      FROM (SELECT DISTINCT arrival FROM l) a)
"""

INCREMENTAL_CATCH_UP_SQL = f"""
{_MARKERS_SQL}
SELECT l.arrival AS run_day, l.ds, l.order_status, COUNT(*) AS orders, {_GROSS} AS gross
FROM l JOIN m USING (arrival) WHERE l.ds > m.marker GROUP BY ALL
"""

INCREMENTAL_MISSED_LATE_ROWS_SQL = f"""
{_MARKERS_SQL}
SELECT l.ds, COUNT(*) AS lines, {_GROSS} AS gross
FROM l JOIN m USING (arrival) WHERE l.ds <= m.marker GROUP BY l.ds
"""
