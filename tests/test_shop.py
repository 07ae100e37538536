import pytest
from pyspark.sql import functions as F

from quayside.plans import shop
from tests.compare import assert_same_rows

CASES = [
    (shop.shop_gmv_by_segment, shop.GMV_BY_SEGMENT_SQL),
    (shop.shop_top_segments, shop.TOP_SEGMENTS_SQL),
    (shop.shop_country_monthly_gmv, shop.COUNTRY_MONTHLY_GMV_SQL),
    (shop.shop_payment_mix, shop.PAYMENT_MIX_SQL),
    (shop.shop_customer_value, shop.CUSTOMER_VALUE_SQL),
    (shop.shop_status_audit, shop.STATUS_AUDIT_SQL),
    (shop.shop_orphan_orders, shop.ORPHAN_ORDERS_SQL),
    (shop.shop_dedup_orders, shop.DEDUP_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_edge_rows(spark):
    # Made-up rows: a mis-cased status, an unknown and a NULL customer, a NULL
    # order id with an amount, and an all-NULL amount group.
    orders = spark.createDataFrame(
        [(1, 1, "2025-01-05", 10.0, "delivered"), (2, 1, "2025-01-06", 5.5, "Delivered"),
         (3, 9, "2025-01-07", 7.0, "delivered"), (4, None, "2025-01-07", 7.0, "delivered"),
         (None, 2, "2025-02-01", 3.0, "delivered"), (6, 3, "2025-02-01", None, "delivered")],
        "order_id long, customer_id long, order_date string, amount double, status string",
    ).withColumn("order_date", F.to_date("order_date"))
    customers = spark.createDataFrame(
        [(1, "USA", "a"), (2, "USA", "b"), (3, None, None)], "customer_id long, country string, segment string")
    got = {(r.country, r.segment): (r.gmv, r.orders) for r in shop.gmv_by_segment(orders, customers).collect()}
    assert got == {("USA", "a"): (10.0, 1), ("USA", "b"): (3.0, 0), (None, None): (0.0, 1)}


def test_rank_ties_and_small_countries(spark):
    gmv = spark.createDataFrame(
        [("X", s, 10.0, 1) for s in ["d", "c", "b", "a"]] + [("Y", "a", 1.0, 1), ("Y", None, 2.0, 1)],
        "country string, segment string, gmv double, orders long")
    got = {(r.country, r.segment): r.rank_in_country for r in shop.top_segments(gmv).collect()}
    assert got == {("X", "a"): 1, ("X", "b"): 2, ("X", "c"): 3, ("Y", "a"): 2, ("Y", None): 1}


def test_distributed_rank_matches_window(spark):
    from pyspark.sql import Window
    from quayside.operators.ranking import rank_within_groups
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id") % 3).alias("g"),
        (F.col("id") * 7919 % 101).alias("v"), F.col("id"))
    got = rank_within_groups(df, ["g"], [F.desc("v"), F.asc("id")], num_partitions=5)
    w = Window.partitionBy("g").orderBy(F.desc("v"), F.asc("id"))
    want = df.withColumn("rank", F.row_number().over(w))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sql_form_of_top_segments_equals_dataframe_form(spark, sf_dir):
    from quayside.plans import shop
    orders = spark.read.parquet(f"{sf_dir}/shop_orders.parquet")
    customers = spark.read.parquet(f"{sf_dir}/shop_customers.parquet")
    in_sql = shop.top_segments_in_sql(orders, customers)
    frames = shop.top_segments(shop.gmv_by_segment(orders, customers))
    assert in_sql.schema.simpleString() == frames.schema.simpleString()
    assert in_sql.exceptAll(frames).count() == 0 and frames.exceptAll(in_sql).count() == 0
    assert "WindowGroupLimit" in in_sql._jdf.queryExecution().executedPlan().toString()


def test_views_over_table_files_push_filters_into_the_scan(spark, sf_dir):
    from quayside.sources.tables import register_views
    register_views(spark, sf_dir, ["shop_orders"])
    df = spark.sql("SELECT status, COUNT(*) AS n FROM shop_orders WHERE status = 'delivered' GROUP BY ALL")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,delivered)]" in plan
    assert df.collect()[0].n == spark.read.parquet(f"{sf_dir}/shop_orders.parquet").where("status = 'delivered'").count()
