import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.functions.columns import clean_order_status
from quayside.operators.lines import clean_orders
from quayside.operators.quality import QualityGateError
from quayside.plans import orders
from tests.compare import assert_same_rows

CASES = [
    (orders.orders_clean, orders.ORDERS_CLEAN_SQL),
    (orders.orders_clean_quarantine, orders.ORDERS_CLEAN_QUARANTINE_SQL),
    (orders.check_orders_raw, orders.CHECK_ORDERS_RAW_SQL),
    (orders.orders_monthly_publish, orders.ORDERS_MONTHLY_PUBLISH_SQL),
    (orders.distinct_months, orders.DISTINCT_MONTHS_SQL),
    (orders.status_mapping_audit, orders.STATUS_MAPPING_AUDIT_SQL),
    (orders.customer_daily_features, orders.CUSTOMER_DAILY_FEATURES_SQL),
    (orders.gross_by_segment, orders.GROSS_BY_SEGMENT_SQL),
    (orders.scan_counts, orders.SCAN_COUNTS_SQL),
    (orders.daily_status_backfill, orders.DAILY_STATUS_BACKFILL_SQL),
    (orders.duplicate_line_report, orders.DUPLICATE_LINE_REPORT_SQL),
    (orders.dedup_order_lines, orders.DEDUP_ORDER_LINES_SQL),
    (orders.late_arrival_report, orders.LATE_ARRIVAL_REPORT_SQL),
    (orders.calendar_gaps, orders.CALENDAR_GAPS_SQL),
    (orders.load_order_lines_table, orders.LOAD_ORDER_LINES_TABLE_SQL),
    (orders.load_customer_dimension, orders.LOAD_CUSTOMER_DIMENSION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql, ordered=job is orders.distinct_months)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql, ordered=job is orders.distinct_months)


def test_status_cleaning_edge_values(spark):
    raw = ["SHIPPED", "shipping", "Pending", "canceled", "ship", "new", "", None, " shipped"]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    got = [r.c for r in df.select(clean_order_status("s").alias("c")).collect()]
    assert got == ["shipped", "shipped", "pending", "cancelled", "other", "other", "other", "other", "other"]


def _lines(spark, rows):
    schema = "order_id long, customer_id long, order_status string, total double, ds date"
    return spark.createDataFrame(rows, schema)


def test_running_totals_count_lines_not_orders(spark):
    day = dt.date(2025, 10, 1)
    df = _lines(spark, [(1, 5, "shipped", 10.0, day), (1, 5, "shipped", 30.0, day), (1, 5, "shipped", 60.0, day)])
    row = orders.daily_status_totals(df).first()
    assert (row.orders, row.gross) == (3, 100.0)


def test_gate_rejects_empty_input_and_keeps_old_months(spark, scratch):
    oct1, nov1 = dt.date(2025, 10, 1), dt.date(2025, 11, 1)
    out = f"{scratch}/out"
    orders.publish_monthly(_lines(spark, [(1, 1, "shipped", 5.0, oct1)]), out, f"{scratch}/s1")
    orders.publish_monthly(_lines(spark, [(2, 1, "PENDING", 0.0, nov1)]), out, f"{scratch}/s2")
    got = sorted((r.ds, r.order_status) for r in spark.read.parquet(out).collect())
    assert got == [(oct1, "shipped"), (nov1, "pending")]
    with pytest.raises(QualityGateError):
        orders.publish_monthly(_lines(spark, [(3, 1, "shipped", None, nov1), (4, 1, "x", -1.0, nov1)]),
                               out, f"{scratch}/s3")
    assert spark.read.parquet(out).count() == 2


def test_check_counts_are_zero_on_cleaned_rows(spark, sf_dir):
    row = orders.check_orders(orders.orders_clean(spark, sf_dir)).first()
    assert (row.neg_totals, row.bad_status) == (0, 0)


def test_gross_window_keeps_both_ends(spark):
    lines = _lines(spark, [(1, 7, "s", 1.0, dt.date(2025, 10, 1)), (2, 7, "s", 2.0, dt.date(2025, 10, 15)),
                           (3, 7, "s", 4.0, dt.date(2025, 10, 16)), (4, 8, "s", 8.0, dt.date(2025, 10, 2))])
    dim = spark.createDataFrame([(7, None)], "customer_id long, segment string")
    got = sorted((r.ds.day, r.gross, r.segment) for r in
                 orders.gross_by_dimension_segment(lines, dim, "2025-10-01", "2025-10-15").collect())
    assert got == [(1, 1.0, None), (15, 2.0, None)]


def test_typed_load_rejects_duplicate_keys_and_keeps_old_table(spark, scratch):
    from quayside.sinks.catalog import load_typed_table
    from quayside.sources.schemas import DIM_CUSTOMER
    spark.sql("CREATE SCHEMA IF NOT EXISTS pk_case")
    good = spark.createDataFrame([(1,), (2,)], "customer_id long")
    good = good.select(*[F.col("customer_id") if f.name == "customer_id" else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in DIM_CUSTOMER.fields])
    load_typed_table(good, "pk_case.dim", DIM_CUSTOMER, scratch, primary_key="customer_id")
    bad = good.union(good.limit(1))
    with pytest.raises(QualityGateError):
        load_typed_table(bad, "pk_case.dim", DIM_CUSTOMER, scratch, primary_key="customer_id")
    assert spark.table("pk_case.dim").count() == 2
    # Ids delivered as text do not fit the declared BIGINT: the load fails and the old table stays.
    as_text = good.withColumn("customer_id", F.col("customer_id").cast("string"))
    with pytest.raises(Exception, match="(?i)cast|customer_id"):
        load_typed_table(as_text, "pk_case.dim", DIM_CUSTOMER, scratch, primary_key="customer_id")
    assert spark.table("pk_case.dim").count() == 2


def test_cleaning_keeps_zero_and_positive_totals_only(spark):
    day = dt.date(2025, 10, 1)
    lines = spark.createDataFrame(  # made-up lines around the zero boundary
        [(1, 5, "shipped", None, day), (2, 5, "shipped", -0.01, day), (3, 5, "shipped", 0.0, day),
         (4, None, "pending", 5.0, day)],
        "order_id long, customer_id long, order_status string, total double, ds date")
    got = sorted((r.order_id, r.customer_id, r.total) for r in clean_orders(lines).collect())
    assert got == [(3, 5, 0.0), (4, None, 5.0)]
    reasons = {r.order_id: r.reason for r in orders.quarantine_orders(lines).collect()}
    assert reasons == {1: "missing_total", 2: "negative_total"}
