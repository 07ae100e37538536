import pytest
from pyspark.sql import functions as F

from quayside.plans import baskets, customers
from tests.compare import assert_same_rows

CASES = [
    (customers.segment_counts, customers.SEGMENT_COUNTS_SQL),
    (customers.segment_profile, customers.SEGMENT_PROFILE_SQL),
    (customers.customer_cohorts, customers.CUSTOMER_COHORTS_SQL),
    (customers.average_order_value_check, customers.AVERAGE_ORDER_VALUE_CHECK_SQL),
    (customers.check_primary_key, customers.CHECK_PRIMARY_KEY_SQL),
    (customers.customer_recency, customers.CUSTOMER_RECENCY_SQL),
    (customers.unknown_customer_lines, customers.UNKNOWN_CUSTOMER_LINES_SQL),
    (customers.segment_disagreement, customers.SEGMENT_DISAGREEMENT_SQL),
    (customers.order_segment_lookup, customers.ORDER_SEGMENT_LOOKUP_SQL),
    (baskets.order_values, baskets.ORDER_VALUES_SQL),
    (baskets.customer_daily_true_gross, baskets.CUSTOMER_DAILY_TRUE_GROSS_SQL),
    (baskets.item_daily_sales, baskets.ITEM_DAILY_SALES_SQL),
    (baskets.item_pair_counts, baskets.ITEM_PAIR_COUNTS_SQL),
    (baskets.top_customers_per_segment, baskets.TOP_CUSTOMERS_PER_SEGMENT_SQL),
    (baskets.monthly_gross_by_region, baskets.MONTHLY_GROSS_BY_REGION_SQL),
]
IDS = [c[0].__name__ for c in CASES]
ORDERED = {customers.segment_counts, customers.segment_profile}


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql, ordered=job in ORDERED)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql, ordered=job in ORDERED)


def test_missing_dimension_falls_back(spark, sf_dir, scratch):
    got = customers.order_segment_lookup(spark, sf_dir, dim_path=f"{scratch}/no-such-dimension")
    assert got.where(F.col("from_dimension")).count() == 0
    lines = spark.read.parquet(f"{sf_dir}/order_lines.parquet")
    assert got.count() == lines.count()


def test_lookup_keeps_matched_null_segment(spark):
    lines = spark.createDataFrame([(1, "A", 7, "Budget"), (2, "B", 8, "Premium"), (3, "C", None, "Standard")],
                                  "order_id long, item_id string, customer_id long, customer_segment string")
    dim = spark.createDataFrame([(7, None)], "customer_id long, segment string")
    got = {r.order_id: (r.segment, r.from_dimension) for r in customers.segment_lookup(lines, dim).collect()}
    assert got == {1: (None, True), 2: ("Premium", False), 3: ("Standard", False)}


def test_recency_boundary(spark):
    import datetime as dt
    lines = spark.createDataFrame([(1, dt.date(2025, 7, 4)), (2, dt.date(2025, 7, 3))], "customer_id long, ds date")
    got = {r.customer_id: (r.days_since_last_order, r.is_active) for r in customers.recency(lines, "2025-12-31").collect()}
    assert got == {1: (180, True), 2: (181, False)}


def test_approx_distinct_within_five_percent(spark, sf_dir, duck):
    got = {r.ds: (r.lines, r.approx_customers) for r in baskets.approx_daily_distinct_customers(spark, sf_dir).collect()}
    exact = dict((r[0], (r[1], r[2])) for r in duck.execute(
        "SELECT ds, COUNT(*), COUNT(DISTINCT customer_id) FROM order_lines GROUP BY ds").fetchall())
    assert got.keys() == exact.keys()
    for ds, (lines, approx) in got.items():
        assert lines == exact[ds][0]
        assert abs(approx - exact[ds][1]) <= 0.05 * exact[ds][1] + 1e-9
        assert approx <= lines


def test_quantiles_within_rank_error(spark, sf_dir):
    import math
    values = baskets.values_per_order(spark.read.parquet(f"{sf_dir}/order_lines.parquet"))
    got = baskets.order_value_quantiles(values).collect()
    by_segment = {}
    for r in values.select("segment", "item_sum").collect():
        by_segment.setdefault(r.segment, []).append(r.item_sum)
    for row in got:
        vals = sorted(by_segment[row.segment])
        n = len(vals)
        assert row.orders == n and row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)
