"""Tables stored by key, footer reads, and joins of skewed keys: their rows and their plans."""

import re

from pyspark.sql import functions as F

from quayside.plans import orders
from tests.compare import assert_same_rows


def final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("+- == Initial Plan ==")[0]


def test_report_over_keyed_tables_has_no_shuffle(spark, sf_dir, duck):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = orders.gross_by_segment_keyed(spark, sf_dir, buckets=8)
        assert "Exchange" not in final_plan(report)
        assert_same_rows(report, duck, orders.GROSS_BY_SEGMENT_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_extent_is_read_from_the_footers(spark, sf_dir, duck, odd_dir, duck_odd):
    found = orders.lake_extent(spark, sf_dir)
    assert re.search(r"PushedAggregation: \[COUNT\(\*\), MIN\(ds\), MAX\(ds\)\]", found._jdf.queryExecution().executedPlan().toString())
    assert_same_rows(found, duck, orders.LAKE_EXTENT_SQL)
    assert_same_rows(orders.lake_extent(spark, odd_dir), duck_odd, orders.LAKE_EXTENT_SQL)
    assert found.first().rows == orders.scan_counts(spark, sf_dir).first().total_rows


def test_spark_splits_a_customer_with_very_many_lines(spark):
    """The segment lookup relies on this instead of spreading such customers itself."""
    from quayside.plans.customers import segment_lookup
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    lines = spark.range(0, 60_000, 1, 8).select(F.col("id").alias("order_id"), F.lit("x").alias("item_id"), F.lit("own").alias("customer_segment"),
                                                F.when(F.col("id") % 3 > 0, F.lit(7)).otherwise(F.col("id")).alias("customer_id"))
    dim = spark.range(0, 60_000, 5).select(F.col("id").alias("customer_id"), F.lit("dim").alias("segment"))
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        found = segment_lookup(lines, dim)
        assert "skew=true" in final_plan(found)
        assert found.count() == 60_000 and found.where("from_dimension").count() == 4_000
    finally:
        for key in conf:
            spark.conf.unset(key)
