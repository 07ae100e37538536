"""Retention, the refreshed dimension, item sales, reconciliation and daily files, against SQL over the same tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.plans import orders, reconciliation, retention, shop
from quayside.sinks.files import write_parquet
from quayside.sources.tables import read_table
from tests.compare import assert_same_rows

CASES = [(retention.customer_retention, retention.CUSTOMER_RETENTION_SQL),
         (retention.customer_dimension_refresh, retention.CUSTOMER_DIMENSION_REFRESH_SQL),
         (shop.shop_item_sales, shop.ITEM_SALES_SQL),
         (reconciliation.publish_reconciliation, reconciliation.PUBLISH_RECONCILIATION_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_item_text(spark):
    """Made-up item texts: repeated items, odd spacing, and parts that cannot be read."""
    texts = ["Item 7 x2; Item 7 x3", " Item 07 x1 ;item 7 x9", "Item 8 x99999999999999999999", None, ""]
    df = spark.createDataFrame([(t, "delivered", dt.date(2025, 3, 1)) for t in texts], "item_details string, status string, order_date date")
    assert [tuple(r) for r in shop.item_sales(shop.with_item_parts(df)).collect()] == [(7, "2025-03", 6, 2)]


def test_republishing_a_month_leaves_the_others(spark, scratch):
    lines = lambda total: spark.createDataFrame(
        [(1, 1, "shipped", total, dt.date(2025, m, 31)) for m in (10, 12)], "order_id long, customer_id long, order_status string, total double, ds date")
    orders.publish_monthly(lines(1.0), f"{scratch}/out", f"{scratch}/a")
    got = orders.republish_month(lines(5.0), "2025-10", f"{scratch}/out", f"{scratch}/b")
    assert sorted((r.ds.month, r.gross) for r in got.collect()) == [(10, 5.0), (12, 1.0)]


def test_daily_files_are_read_as_one_table(spark, scratch):
    for day in ("2025-01-01", "2025-01-02"):
        write_parquet(spark.range(3).withColumn("ds", F.lit(day)), f"{scratch}/order_lines_{day}.parquet")
    assert read_table(spark, scratch, "order_lines").count() == 6
