"""Segment periods, running order values and customer reach against SQL and plain Python."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from quayside.operators.running import running_totals
from quayside.plans import history, reach
from tests.compare import assert_same_rows

D = dt.date
CASES = [(history.order_segment_as_of, history.ORDER_SEGMENT_AS_OF_SQL), (history.customer_running_value, history.CUSTOMER_RUNNING_VALUE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables,con", [("sf_dir", "duck"), ("odd_dir", "duck_odd")])
def test_matches_sql(spark, request, tables, con, job, sql):
    assert_same_rows(job(spark, request.getfixturevalue(tables)), request.getfixturevalue(con), sql)


def test_periods_of_one_customer(spark, scratch):
    at = lambda day, hour: dt.datetime(2025, 6, day, hour)
    rows = [  # made-up lines: (customer, day, segment, arrival)
        (1, D(2025, 6, 1), None, at(2, 1)), (1, D(2025, 6, 2), "B", at(3, 1)), (1, D(2025, 6, 2), "A", at(3, 0)), (1, D(2025, 6, 5), "B", at(6, 1)),
        (1, D(2025, 6, 7), "C", at(8, 1)), (1, D(2025, 6, 7), "A", at(8, 1)), (1, D(2025, 6, 9), None, at(10, 1)), (None, D(2025, 6, 2), "A", at(3, 1))]
    lines = spark.createDataFrame([(i, "x", *r) for i, r in enumerate(rows)],
                                  "order_id long, item_id string, customer_id long, ds date, customer_segment string, arrived_at timestamp_ntz")
    periods = history.segment_periods(lines)
    assert sorted(tuple(r)[1:] for r in periods.collect()) == [("A", D(2025, 6, 7), None), ("B", D(2025, 6, 2), D(2025, 6, 6))]
    found = {r.order_id: r.segment for r in history.with_valid_segment(lines, periods).collect()}
    assert found == {0: None, 1: "B", 2: "B", 3: "B", 4: "A", 5: "A", 6: "A", 7: None}


def test_running_totals_carry_over_tasks(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["big", "big", "big", "b", None]), i, draw.choice([None, 1, 5, -2]), "x") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, at int, n int, last string").repartition(5)
    out = running_totals(df, ["g"], ["at"], {"total": F.col("n")}, {"before": "at"}, num_partitions=9).withColumn("task", F.spark_partition_id())
    expected, totals, before = {}, {}, {}
    for g, at, n, _ in rows:
        totals[g] = totals.get(g, 0) + (n or 0)
        expected[at] = (totals[g], before.get(g))
        before[g] = at
    found = out.collect()
    assert {r["at"]: (r.total, r.before) for r in found} == expected and len(found) == 500
    assert out.columns == ["g", "at", "n", "last", "total", "before", "task"]


def test_a_large_customer_spreads_over_tasks(spark):
    lines = spark.range(2000).select(F.col("id").alias("order_id"), F.lit("x").alias("item_id"), F.lit(7).alias("customer_id"),
                                     F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 90).cast("int")).alias("ds"), F.lit(1.5).alias("item_price"))
    coalesced = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = history.running_order_value(lines)
        tasks = out.groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 2 and out.agg(F.max("running_value")).first()[0] == 3000.0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)


@pytest.mark.parametrize("tables,con", [("sf_dir", "duck"), ("odd_dir", "duck_odd")])
def test_reach_is_close_to_the_exact_counts(spark, request, tables, con):
    found = {tuple(r)[:3]: r.customers for r in reach.customer_reach_any_range(spark, request.getfixturevalue(tables)).collect()}
    exact = {r[:3]: r[3:] for r in request.getfixturevalue(con).execute(reach.EXACT_CUSTOMER_REACH_SQL).fetchall()}
    assert found.keys() == exact.keys() and len(found) > 1000
    assert all(abs(found[k] - n) <= math.ceil(0.05 * either) for k, (n, either) in exact.items())


def test_reach_beyond_the_exact_range(spark):
    # Made-up customers, far more than a sketch of 2 ** 9 hashes holds; half of each day's also order in the other segment.
    lines = spark.range(60_000).select(F.col("id").alias("customer_id"), F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 3).cast("int")).alias("ds"),
                                       F.explode(F.when(F.col("id") % 2 == 0, F.array(F.lit("A"), F.lit("B"))).otherwise(F.array(F.lit("A")))).alias("customer_segment"))
    sketches = reach.daily_customer_sketches(lines, 9)
    found = {(r.last_day.day, r.segment_a, r.segment_b): r.customers for r in reach.reach(sketches, 2, 9).collect()}
    for key, exact in {(1, "A", "A"): 20_000, (2, "A", "A"): 40_000, (3, "A", "A"): 40_000, (3, "A", "B"): 20_000, (3, "B", "B"): 20_000}.items():
        assert abs(found[key] - exact) < 0.2 * 40_000
