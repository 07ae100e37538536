"""Output layouts of the publishing jobs: folders per period, one file per month, ZSTD, sort order."""

from __future__ import annotations

import glob
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quayside.plans import generate, health, orders, warehouse


def data_files(folder: str) -> list[str]:
    return sorted(glob.glob(os.path.join(folder, "**", "*.parquet"), recursive=True))


def codecs(folder: str) -> set[str]:
    return {pq.ParquetFile(f).metadata.row_group(0).column(0).compression
            for f in data_files(folder) if pq.ParquetFile(f).metadata.num_row_groups}


def test_generated_lines_have_one_zstd_folder_per_day(spark, sf_dir, scratch):
    generate.generate_order_lines(spark, sf_dir, output_dir=scratch).count()
    days = sorted(d for d in os.listdir(scratch) if d.startswith("ds="))
    assert len(days) == 31 and days[0] == "ds=2025-10-01" and days[-1] == "ds=2025-10-31"
    assert codecs(scratch) == {"ZSTD"}


def test_monthly_publish_writes_one_sorted_zstd_file_per_month(spark, sf_dir, scratch):
    out = os.path.join(scratch, "out")
    published = orders.orders_monthly_publish(spark, sf_dir, output_dir=out)
    months = [r[0] for r in orders.distinct_months(spark, sf_dir).collect()]
    assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == [f"orders_{m}.parquet" for m in months]
    for month in months:
        table = pq.read_table(os.path.join(out, f"orders_{month}.parquet")).to_pandas()
        assert {f"{ds:%Y-%m}" for ds in table["ds"]} == {month}
        keys = list(zip(table["ds"], table["order_status"]))
        assert keys == sorted(keys)
    assert codecs(out) == {"ZSTD"}
    assert published.agg(F.sum("orders")).first()[0] == orders.orders_clean(spark, sf_dir).count()


def test_customer_features_have_one_folder_per_day(spark, sf_dir, scratch):
    orders.customer_daily_features(spark, sf_dir, output_dir=scratch).count()
    days = {d.split("=", 1)[1] for d in os.listdir(scratch) if d.startswith("ds=")}
    lines = spark.read.parquet(f"{sf_dir}/order_lines.parquet")
    present = {r[0].isoformat() for r in lines.select("ds").distinct().collect()}
    assert days == present


def test_country_figures_are_published_as_zstd(spark, sf_dir, scratch):
    out = os.path.join(scratch, "out")
    health.life_expectancy_by_country(spark, sf_dir, output_dir=out).count()
    assert codecs(out) == {"ZSTD"}


def test_product_export_writes_one_json_object_per_line(spark, sf_dir, scratch):
    back = warehouse.export_products_json(spark, sf_dir, output_dir=scratch)
    records = [json.loads(line) for path in glob.glob(os.path.join(scratch, "*.json"))
               for line in open(path, encoding="utf-8") if line.strip()]
    assert len(records) == back.count() == spark.read.parquet(f"{sf_dir}/product_inventory.parquet").count()
    assert all(set(r) == {"sku", "name", "category", "unit_price", "is_active"} for r in records)


def test_order_quarantine_and_clean_rows_are_written_apart_and_add_up(spark, sf_dir, scratch):
    held = orders.orders_clean_quarantine(spark, sf_dir, output_dir=scratch)
    clean = spark.read.parquet(os.path.join(scratch, "clean"))
    raw = spark.read.parquet(f"{sf_dir}/order_lines.parquet").count()
    assert held.count() + clean.count() == raw
    assert clean.where(F.col("total").isNull() | (F.col("total") < 0)).count() == 0


def test_panel_quarantine_and_passing_rows_are_written_apart_and_add_up(spark, sf_dir, scratch):
    held = health.life_expectancy_quarantine(spark, sf_dir, output_dir=scratch)
    passing = spark.read.parquet(os.path.join(scratch, "clean"))
    raw = spark.read.parquet(f"{sf_dir}/life_expectancy.parquet").count()
    assert held.count() + passing.count() == raw
    assert held.where(F.size("reasons") == 0).count() == 0
