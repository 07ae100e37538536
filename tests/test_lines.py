"""Deduplicated order lines; the rows are made up for the tests."""

import pytest

from quayside.operators import lines
from quayside.plans import baskets, retention


@pytest.fixture()
def order_lines(spark, monkeypatch):
    """3,000 lines of 1,000 orders, each there twice, when a task takes 100 lines."""
    monkeypatch.setattr(lines, "LINES_PER_TASK", 100)
    once = spark.range(3000).selectExpr("id div 3 as order_id", "id % 3 as item_id", "id div 30 as customer_id", "date'2025-01-01' as ds",
                                        "'a' as customer_segment", "'b' as item_name", "2.5D as item_price", "7.5D as total")
    return once.union(once)


def test_tasks_follow_the_number_of_lines(order_lines):
    values = baskets.values_per_order(order_lines)
    assert values.rdd.getNumPartitions() == 60
    assert {(r.lines, r.item_sum, r.consistent) for r in values.collect()} == {(3, 7.5, True)} and values.count() == 1000


def test_daily_values_keep_the_tasks_of_their_orders(order_lines):
    gross = baskets.daily_true_gross(baskets.values_per_order(order_lines))
    assert "hashpartitioning(order_id#" in (plan := gross._jdf.queryExecution().toString()) and ", 60), REPARTITION_BY_NUM" in plan
    assert {(r.orders, r.lines, r.order_value) for r in gross.collect()} == {(10, 30, 75.0)}


def test_quantiles_see_each_order_once(order_lines):
    [row] = baskets.order_value_quantiles(baskets.values_per_order(order_lines)).collect()
    assert (row.orders, row.p50, row.p99) == (1000, 7.5, 7.5)
    assert ", 60), REPARTITION_BY_NUM" in baskets.order_value_quantiles(baskets.values_per_order(order_lines))._jdf.queryExecution().toString()


def test_item_sales_count_copies_once(order_lines):
    sales = baskets.item_sales(order_lines)
    assert ", 60), REPARTITION_BY_NUM" in sales._jdf.queryExecution().toString()
    assert {(r.item_id, r.orders, r.revenue) for r in sales.collect()} == {(i, 1000, 2500.0) for i in range(3)}


def test_refreshed_dimension_counts_copies_once(spark, order_lines):
    customers = spark.sql("select 5L as customer_id, 0L as total_orders, 0D as lifetime_value, 0D as average_order_value, "
                          "date'2020-01-01' as last_order_date, 0 as days_since_last_order, false as is_active")
    refreshed = retention.refreshed_dimension(customers, order_lines, "2025-01-31")
    assert ", 60), REPARTITION_BY_NUM" in refreshed._jdf.queryExecution().toString()
    assert [(r.total_orders, r.lifetime_value, r.days_since_last_order) for r in refreshed.collect()] == [(10, 75.0, 30)]
