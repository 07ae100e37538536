import datetime as dt
import json
import os

import pytest

from quayside.plans import warehouse
from tests.compare import assert_same_rows

CASES = [
    (warehouse.warehouse_revenue_by_category, warehouse.REVENUE_BY_CATEGORY_SQL),
    (warehouse.top_products_per_category, warehouse.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (warehouse.warehouse_dropped_sales, warehouse.DROPPED_SALES_SQL),
    (warehouse.warehouse_customer_monthly, warehouse.CUSTOMER_MONTHLY_SQL),
    (warehouse.product_name_collisions, warehouse.NAME_COLLISIONS_SQL),
    (warehouse.export_products_json, warehouse.EXPORT_PRODUCTS_JSON_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_report_is_sorted_by_revenue(spark, sf_dir):
    revenue = [r.total_revenue_usd for r in warehouse.warehouse_revenue_by_category(spark, sf_dir).collect()]
    present = [v for v in revenue if v is not None]
    assert present == sorted(present, reverse=True)
    assert revenue[: len(present)] == present


def _sample_files(folder):
    """Seven sales and four products, made up for the test: one product is inactive and one SKU unknown."""
    os.makedirs(f"{folder}/sales")
    with open(f"{folder}/sales/sales.csv", "w") as f:
        f.write("order_id,product_sku,quantity,sale_date,customer_id\n"
                "1,SADDLE-11,2,2025-03-02,C7\n2,SADDLE-11,1,2025-03-09,C7\n3,SADDLE-11,4,2025-04-01,C8\n"
                "4,FORK-20,1,2025-03-15,C9\n5,BELL-05,10,2025-03-20,C7\n6,PUMP-01,3,2025-03-21,C9\n7,GONE-99,1,2025-03-22,C9\n")
    product = lambda sku, name, category, price, active=True: {
        "sku": sku, "name": name, "category": category, "unit_price": price, "is_active": active}
    os.makedirs(f"{folder}/products")
    with open(f"{folder}/products/products.json", "w") as f:
        json.dump([product("SADDLE-11", "Trail Saddle", "Frames", 35.5), product("FORK-20", "Gravel Fork", "Frames", 310.0),
                   product("BELL-05", "City Bell", "Accessories", 6.25), product("PUMP-01", "Hand Pump", "Accessories", 12.0, False)], f)
    return f"{folder}/sales", f"{folder}/products"


def test_sample_files_twice(spark, scratch):
    sales, products = _sample_files(scratch)
    audit = warehouse.load_raw_layer_from_files(spark, sales, products, f"{scratch}/layers").first()
    assert (audit.orders_loaded, audit.products_loaded) == (7, 4)
    for _ in range(2):
        rows = [tuple(r) for r in warehouse.run_etl(spark, sales, products, f"{scratch}/layers").collect()]
        assert rows == [("Frames", "Gravel Fork", "2025-03", 1, 310.0, 1), ("Frames", "Trail Saddle", "2025-04", 4, 142.0, 1),
                        ("Frames", "Trail Saddle", "2025-03", 3, 106.5, 1), ("Accessories", "City Bell", "2025-03", 10, 62.5, 1)]


def test_failed_load_stops_the_transform(spark, scratch):
    sales, products = _sample_files(scratch)
    with open(f"{sales}/sales.csv", "a") as f:
        f.write("9999,BELL-05,not-a-number,2025-03-05,C1\n")
    with pytest.raises(Exception):
        warehouse.run_etl(spark, sales, products, f"{scratch}/layers2")
    assert not os.path.exists(f"{scratch}/layers2/{warehouse.ANALYTICAL_LAYER}/revenue_by_category")


def test_rows_loaded_again_count_once(spark, scratch):
    sales, products = _sample_files(scratch)
    once = warehouse.run_etl(spark, sales, products, f"{scratch}/a", distinct=True).collect()
    assert once == warehouse.run_etl(spark, sales, products, f"{scratch}/a").collect()
    for folder, name in ((sales, "sales.csv"), (products, "products.json")):
        with open(f"{folder}/{name}") as f, open(f"{folder}/again-{name}", "w") as g:
            g.write(f.read())
    assert warehouse.run_etl(spark, sales, products, f"{scratch}/a", distinct=True).collect() == once
    assert warehouse.run_etl(spark, sales, products, f"{scratch}/a").collect() != once


def test_edge_rows(spark):
    # Made-up rows: an inactive product, an unknown SKU, a customer buying two SKUs
    # sharing name and category, and a product sold in two months.
    sales = spark.createDataFrame(
        [(1, "A", 1, dt.date(2025, 1, 3), "C1"), (2, "B", 2, dt.date(2025, 1, 4), "C1"),
         (3, "A", 1, dt.date(2025, 2, 1), "C2"), (4, "Z", 9, dt.date(2025, 1, 1), "C3"),
         (5, "I", 4, dt.date(2025, 1, 1), "C3")],
        "order_id long, product_sku string, quantity long, sale_date date, customer_id string")
    products = spark.createDataFrame(
        [("A", "Same", "Brakes", 10.0, True), ("B", "Same", "Brakes", 20.0, True), ("I", "Old", "Brakes", 5.0, False)],
        "sku string, name string, category string, unit_price double, is_active boolean")
    got = {(r.product_name, r.sales_month): (r.total_units_sold, r.total_revenue_usd, r.distinct_customers)
           for r in warehouse.revenue_by_category(sales, warehouse.flatten_products(products)).collect()}
    assert got == {("Same", "2025-01"): (3, 50.0, 1), ("Same", "2025-02"): (1, 10.0, 1)}
    dropped = {(r.reason, r.sales_month): (r.rows, r.units) for r in warehouse.dropped_sales(sales, products).collect()}
    assert dropped == {("unknown_sku", "2025-01"): (1, 9), ("inactive", "2025-01"): (1, 4)}
