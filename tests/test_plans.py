"""Physical-plan checks: filters reach the Parquet scan, scans read only needed
columns, ranking keeps k rows per task, and no job evaluates Python per row."""

from __future__ import annotations

import re

import pytest

from quayside.operators.lines import clean_orders
from quayside.plans import baskets, customers, health, orders, shop, warehouse
from quayside.sources.tables import read_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_columns(plan: str, table: str) -> list[list[str]]:
    """The ReadSchema field names of every scan of ``table``."""
    found = []
    for line in plan.splitlines():
        if f"{table}.parquet" in line and "ReadSchema: struct<" in line:
            schema = line.split("ReadSchema: struct<", 1)[1].rsplit(">", 1)[0]
            found.append([f.split(":")[0] for f in schema.split(",")])
    return found


def test_date_window_is_pushed_into_the_scan(spark, sf_dir):
    lines = read_table(spark, sf_dir, "order_lines")
    dim = read_table(spark, sf_dir, "dim_customer")
    plan = physical(orders.gross_by_dimension_segment(lines, dim, "2025-10-01", "2025-10-15"))
    assert "GreaterThanOrEqual(ds,2025-10-01)" in plan and "LessThanOrEqual(ds,2025-10-15)" in plan


def test_cleaning_reads_only_the_columns_it_keeps(spark, sf_dir):
    plan = physical(clean_orders(read_table(spark, sf_dir, "order_lines")))
    assert scan_columns(plan, "order_lines") == [["order_id", "customer_id", "order_status", "total", "ds"]]
    assert "GreaterThanOrEqual(total,0.0)" in plan


def test_delivered_filter_reaches_the_shop_scan(spark, sf_dir):
    plan = physical(shop.shop_gmv_by_segment(spark, sf_dir))
    assert "EqualTo(status,delivered)" in plan
    assert scan_columns(plan, "shop_orders") == [["order_id", "customer_id", "amount", "status"]]


def test_top_k_keeps_k_rows_per_task_before_the_shuffle(spark, sf_dir):
    plans = [physical(shop.shop_top_segments(spark, sf_dir)),
             physical(baskets.top_customers_per_segment(spark, sf_dir)),
             physical(warehouse.top_products_per_category(spark, sf_dir))]
    for plan in plans:
        assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("job", [
    shop.shop_customer_value, shop.shop_orphan_orders, orders.status_mapping_audit, orders.late_arrival_report,
    customers.order_segment_lookup, customers.customer_recency, baskets.order_values, baskets.item_pair_counts,
    baskets.monthly_gross_by_region, baskets.approx_order_value_quantiles, warehouse.warehouse_dropped_sales,
    health.life_expectancy_quarantine,
], ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf_dir, job):
    plan = physical(job(spark, sf_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF", plan)


def test_sql_over_a_file_path_pushes_its_filter(spark, sf_dir):
    df = spark.sql(f"SELECT order_status, COUNT(*) AS lines FROM parquet.`{sf_dir}/order_lines.parquet` "
                   "WHERE ds BETWEEN DATE'2025-10-01' AND DATE'2025-10-15' GROUP BY ALL")
    plan = physical(df)
    assert "GreaterThanOrEqual(ds,2025-10-01)" in plan
    assert scan_columns(plan, "order_lines") == [["order_status", "ds"]]
    expected = read_table(spark, sf_dir, "order_lines").where("ds BETWEEN '2025-10-01' AND '2025-10-15'").count()
    assert sum(r.lines for r in df.collect()) == expected
