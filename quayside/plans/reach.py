"""Distinct customers of any range of days, from one small summary for each day and segment.

Distinct counts cannot be added up over days.  A theta sketch can: it keeps a bounded sample
of hashed ids, from which the number of distinct ids is estimated, and two sketches give that
of their union and of their intersection.  The order lines are read once, when the
summaries are written; every range is answered from these alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import new_work_dir
from quayside.sinks.files import write_parquet
from quayside.sources.tables import read_table

#: Sketches keep up to 2 ** SKETCH_BITS hashes: exact up to about as many ids, and within about 1 % (one standard deviation) beyond.
SKETCH_BITS = 13


def daily_customer_sketches(order_lines: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """(ds, segment, customers): a sketch of the customer ids for each day and segment; lines without either are left out."""
    return (order_lines.where("customer_id is not null and customer_segment is not null").groupBy("ds", F.col("customer_segment").alias("segment"))
            .agg(F.theta_sketch_agg("customer_id", bits).alias("customers")))


def reach(sketches: DataFrame, days: int, bits: int = SKETCH_BITS) -> DataFrame:
    """(last_day, segment_a, segment_b, customers) for each stored day, over the ``days`` days that end with it.

    ``customers`` estimates how many ordered in both segments, and for a segment with itself
    how many ordered at all.  Only pairs of which both occur in the range are listed.
    """
    last_days = sketches.select(F.col("ds").alias("last_day")).distinct()
    # Each summary counts in the ranges that end up to ``days`` - 1 days later.
    spread = sketches.select("segment", "customers", F.explode(F.sequence("ds", F.date_add("ds", days - 1))).alias("last_day"))
    ranges = spread.join(last_days, "last_day").groupBy("last_day", "segment").agg(F.theta_union_agg("customers", bits).alias("customers"))
    per_day = ranges.groupBy("last_day").agg(F.sort_array(F.collect_list(F.struct("segment", "customers"))).alias("held"))  # one entry for each segment
    a, b = F.col("a"), F.col("b")
    return (per_day.select("last_day", "held", F.explode("held").alias("a")).select("last_day", "a", F.explode("held").alias("b"))
            .where(a["segment"] <= b["segment"])
            .select("last_day", a["segment"].alias("segment_a"), b["segment"].alias("segment_b"),
                    F.theta_sketch_estimate(F.when(a["segment"] == b["segment"], a["customers"])
                                            .otherwise(F.theta_intersection(a["customers"], b["customers"]))).alias("customers")))


def customer_reach_any_range(spark: SparkSession, source_dir: str, days: int = 30, summary_dir: str | None = None) -> DataFrame:
    """Store the daily summaries, then estimate the customers of every 30-day range and of each two segments in it."""
    out = summary_dir or f"{new_work_dir(spark, 'customer_reach')}/daily"
    write_parquet(daily_customer_sketches(read_table(spark, source_dir, "order_lines")), out)
    return reach(spark.read.parquet(out), days)


#: The exact figures, and the distinct customers of either segment, of which the estimate may be 5 % off.
EXACT_CUSTOMER_REACH_SQL = """
WITH l AS (SELECT DISTINCT ds, customer_segment AS segment, customer_id FROM order_lines WHERE customer_id IS NOT NULL AND customer_segment IS NOT NULL),
r AS (SELECT DISTINCT d.ds AS last_day, segment, customer_id FROM (SELECT DISTINCT ds FROM l) d JOIN l ON l.ds BETWEEN d.ds - 29 AND d.ds),
sizes AS (SELECT last_day, segment, COUNT(*) AS n FROM r GROUP BY ALL),
shared AS (SELECT a.last_day, a.segment AS segment_a, b.segment AS segment_b, COUNT(*) AS n
         FROM r a JOIN r b ON a.last_day = b.last_day AND a.customer_id = b.customer_id AND a.segment <= b.segment GROUP BY ALL)
SELECT a.last_day, a.segment AS segment_a, b.segment AS segment_b, COALESCE(shared.n, 0) AS customers, a.n + b.n - COALESCE(shared.n, 0) AS either
FROM sizes a JOIN sizes b ON a.last_day = b.last_day AND a.segment <= b.segment
LEFT JOIN shared ON shared.last_day = a.last_day AND shared.segment_a = a.segment AND shared.segment_b = b.segment
"""
