"""Incremental publishing that restates earlier days when late lines arrive.

There is one run for each arrival day.  A run publishes afresh every order day that got a
line on it, late ones included, and leaves all other days alone.  A ledger records what
each run published, so that a figure can be traced back to the runs that changed it.

``publish_arrivals`` does the runs that are still due, all in one pass: after a missed
week it reads the lines of the changed days once, not seven times.  Under ``work_dir`` it keeps

- ``days/ds=<day>``: the published figures of one order day, replaced as a whole;
- ``ledger/run_day=<day>``: what the run of that arrival day published;
- ``state``: the last arrival day that is done.

The state is saved last.  A run that stopped earlier is repeated with the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import cents
from quayside.session import new_work_dir
from quayside.sinks.files import write_parquet
from quayside.sinks.state import MarkerStore
from quayside.sources.tables import read_parquet_or_empty, read_table

FIGURES = [T.StructField("order_status", T.StringType()), T.StructField("orders", T.LongType()), T.StructField("gross", T.DoubleType())]
DAYS = T.StructType([*FIGURES, T.StructField("ds", T.DateType())])
LEDGER = T.StructType([T.StructField("ds", T.DateType()), *FIGURES, T.StructField("run_day", T.DateType())])

BEFORE_ALL = dt.date(1900, 1, 1)


def restatements(lines: DataFrame, after: dt.date, until: dt.date) -> DataFrame:
    """(run_day, ds, order_status, orders, gross) that the runs after ``after`` up to ``until`` publish.

    The lines are grouped once by day, status and arrival day.  What each run publishes
    is then summed from these groups, whose number the calendar bounds.
    """
    arrived = F.to_date("arrived_at")
    due = lines.where((arrived > F.lit(after)) & (arrived <= F.lit(until)) & F.col("ds").isNotNull())
    # One value for each order day that changed; as a plain list it prunes the scan below.
    changed = [r.ds for r in due.select("ds").distinct().collect()]
    seen = (lines.where(F.col("ds").isin(changed) & (arrived <= F.lit(until))).groupBy("ds", "order_status", arrived.alias("arrival"))
            .agg(F.count("*").alias("orders"), F.sum(cents("total")).alias("cents")))
    runs = seen.where(F.col("arrival") > F.lit(after)).select("ds", F.col("arrival").alias("run_day")).distinct()
    return (runs.join(seen, "ds").where("arrival <= run_day").groupBy("run_day", "ds", "order_status")
            .agg(F.sum("orders").alias("orders"), (F.sum("cents") / F.lit(100.0)).alias("gross")))


def publish_arrivals(lines: DataFrame, work_dir: str, until: dt.date | None = None) -> dt.date | None:
    """Do the runs of all arrival days after the last one done, up to ``until`` (or the newest); None if there are none.

    Lines without an order day or an arrival time are not published.
    """
    spark = lines.sparkSession
    store = MarkerStore(spark, f"{work_dir}/state", default=BEFORE_ALL)
    done = store.read()
    arrived = F.to_date("arrived_at")
    due = lines.where(arrived > F.lit(done))
    newest = (due if until is None else due.where(arrived <= F.lit(until))).agg(F.max(arrived)).first()[0]
    if newest is None:
        return None
    write_parquet(restatements(lines, done, newest).hint("rebalance", "run_day"), f"{work_dir}/ledger", partition_by=["run_day"], dynamic_overwrite=True)
    now = read_ledger(spark, work_dir).where((F.col("run_day") > F.lit(done)) & (F.col("run_day") <= F.lit(newest)))
    last = now.groupBy("ds").agg(F.max("run_day").alias("run_day"))
    write_parquet(now.join(last, ["ds", "run_day"]).select(*DAYS.fieldNames()).hint("rebalance", "ds"), f"{work_dir}/days",
                  partition_by=["ds"], dynamic_overwrite=True)
    store.save(newest)
    return newest


def read_days(spark: SparkSession, work_dir: str) -> DataFrame:
    """The figures as published now."""
    return read_parquet_or_empty(spark, f"{work_dir}/days", DAYS)


def read_ledger(spark: SparkSession, work_dir: str) -> DataFrame:
    """What every run published."""
    return read_parquet_or_empty(spark, f"{work_dir}/ledger", LEDGER)


def changes(spark: SparkSession, work_dir: str) -> DataFrame:
    """Each published figure with the runs that stated its day, and what the first of them said (0 if it had no such status)."""
    ledger = read_ledger(spark, work_dir)
    runs = ledger.groupBy("ds").agg(F.min("run_day").alias("first_run"), F.max("run_day").alias("last_run"), F.countDistinct("run_day").alias("runs"))
    first = ledger.select("ds", F.col("run_day").alias("first_run"), F.col("order_status").alias("status"), F.col("orders").alias("first_orders"))
    days = read_days(spark, work_dir).join(runs, "ds").alias("now")
    same = (F.col("now.ds") == first.ds) & (F.col("now.first_run") == first.first_run) & F.col("order_status").eqNullSafe(F.col("status"))
    return days.join(first, same, "left").select("now.ds", "order_status", "orders", "gross", "now.first_run", "last_run", "runs",
                                                 F.coalesce("first_orders", F.lit(0)).cast("long").alias("first_orders"))


def incremental_late_corrections(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily status counts with every late line in its own day, and how each figure changed from run to run.

    Arrivals are published month by month, so that one pass restates a bounded number of days.
    """
    work = work_dir or new_work_dir(spark, "late_corrections")
    lines = read_table(spark, source_dir, "order_lines")
    months = [r[0] for r in lines.select(F.last_day(F.to_date("arrived_at")).alias("until")).distinct().orderBy("until").collect()]
    for until in months:
        if until is not None:
            publish_arrivals(lines, work, until)
    return changes(spark, work)


INCREMENTAL_LATE_CORRECTIONS_SQL = """
WITH l AS (SELECT *, CAST(arrived_at AS DATE) AS arrival FROM order_lines WHERE ds IS NOT NULL AND arrived_at IS NOT NULL),
runs AS (SELECT ds, MIN(arrival) AS first_run, MAX(arrival) AS last_run, COUNT(DISTINCT arrival) AS runs FROM l GROUP BY ds)
SELECT ds, order_status, COUNT(*) AS orders, SUM(CAST(ROUND(total * 100) AS BIGINT)) / 100.0 AS gross,
       first_run, last_run, runs, COUNT(*) FILTER (WHERE arrival = first_run) AS first_orders
FROM l JOIN runs USING (ds) GROUP BY ds, order_status, first_run, last_run, runs
"""
