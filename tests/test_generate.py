from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.plans import generate
from quayside.sources.schemas import DIM_CUSTOMER


def test_invariants(spark, sf_dir):
    lines = generate.generate_order_lines(spark, sf_dir).cache()
    assert lines.columns == generate.OUTPUT_COLUMNS
    per_day = lines.groupBy("ds").agg(F.count_distinct("order_id").alias("n")).collect()
    assert len(per_day) == 31 and all(200 <= r.n <= 500 for r in per_day)
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("item_id").alias("items"),
        F.count_distinct("customer_id", "customer_name", "order_status", "ds").alias("shared"),
        F.count_distinct(F.coalesce("customer_segment", F.lit("<null>"))).alias("segments"))
    assert per_order.where((F.col("n") < 1) | (F.col("n") > 5) | (F.col("items") != F.col("n"))
                           | (F.col("shared") != 1) | (F.col("segments") != 1)).count() == 0
    assert lines.where((F.col("item_price") < 10) | (F.col("item_price") > 500)
                       | (F.round("item_price", 2) != F.col("item_price"))).count() == 0
    w = Window.partitionBy("order_id").orderBy("total").rowsBetween(Window.unboundedPreceding, 0)
    running = lines.withColumn("expected", F.round(F.sum("item_price").over(w), 2))
    assert running.where(F.abs(F.col("expected") - F.col("total")) > 1e-9).count() == 0
    dim = spark.read.parquet(f"{sf_dir}/dim_customer.parquet").select("customer_id", F.col("segment").alias("d"))
    joined = lines.join(dim, "customer_id", "left")
    assert joined.where(F.col("d").isNotNull() & (F.col("d") != F.col("customer_segment"))).count() == 0
    assert joined.where(F.col("d").isNull() & F.col("customer_id").isin(
        [r.customer_id for r in dim.where(F.col("d").isNull()).collect()] or [-1])
        & F.col("customer_segment").isNotNull()).count() == 0
    assert joined.where(~F.col("customer_id").isin([r.customer_id for r in dim.collect()])
                        & ~F.col("customer_segment").isin(generate.SEGMENTS)).count() == 0


def test_repeatable_and_partition_independent(spark, sf_dir):
    dim = spark.read.parquet(f"{sf_dir}/dim_customer.parquet")
    a = generate.generate_lines(spark, dim, "2025-10-01", "2025-10-03", seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.generate_lines(spark, dim.repartition(5), "2025-10-01", "2025-10-03", seed=7)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    c = generate.generate_lines(spark, dim, "2025-10-01", "2025-10-03", seed=8)
    assert a.exceptAll(c).count() > 0


def test_missing_dimension_counts_as_empty(spark, sf_dir, scratch):
    lines = generate.generate_order_lines(spark, sf_dir, "2025-10-01", "2025-10-02",
                                          dim_path=f"{scratch}/missing", output_dir=f"{scratch}/out")
    assert lines.where(~F.col("customer_segment").isin(generate.SEGMENTS)).count() == 0
    assert lines.where((F.col("customer_id") < 1000) | (F.col("customer_id") > 9999)).count() == 0


def test_customer_dimension_invariants(spark):
    dim = generate.generate_customer_dimension(spark, 3000, seed=11, as_of="2025-12-31",
                                               id_range=(1000, 5999)).cache()
    assert [(f.name, f.dataType) for f in dim.schema] == [(f.name, f.dataType) for f in DIM_CUSTOMER]
    stats = dim.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("ids"),
                    F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi")).first()
    assert (stats.n, stats.ids) == (3000, 3000) and stats.lo >= 1000 and stats.hi <= 5999
    bad = dim.where(
        (F.col("acquisition_date") < F.lit("2022-12-31").cast("date"))
        | (F.col("acquisition_date") > F.lit("2025-12-30").cast("date"))
        | (F.col("last_order_date") < F.col("acquisition_date"))
        | (F.col("last_order_date") > F.lit("2025-12-31").cast("date"))
        | (F.col("days_since_last_order") != F.datediff(F.lit("2025-12-31").cast("date"), "last_order_date"))
        | (F.col("is_active") != (F.col("days_since_last_order") <= 180))
        | (F.col("average_order_value") != F.bround(F.col("lifetime_value") / F.col("total_orders"), 2))
        | ~F.col("total_orders").between(1, 500) | ~F.col("credit_limit").between(1000, 100000)
        | ~F.col("lifetime_value").between(100, 50000) | ~F.col("zip_code").rlike("^[0-9]{5}$")
        | ~F.col("segment").isin(generate.SEGMENTS) | ~F.col("region").isin(generate.REGIONS))
    assert bad.count() == 0
    again = generate.generate_customer_dimension(spark, 3000, seed=11, as_of="2025-12-31", id_range=(1000, 5999))
    assert again.exceptAll(dim).count() == 0


def test_customer_dimension_needs_room_for_its_ids(spark):
    import pytest
    with pytest.raises(ValueError):
        generate.generate_customer_dimension(spark, 11, seed=1, as_of="2025-12-31", id_range=(1, 10))


def test_shop_orders_name_existing_customers(spark):
    customers = generate.generate_shop_customers(spark, 500, seed=3).cache()
    orders = generate.generate_shop_orders(spark, 5000, 500, seed=3).cache()
    assert customers.select("customer_id").distinct().count() == 500
    assert orders.join(customers, "customer_id", "left_anti").count() == 0
    assert orders.select("order_id").distinct().count() == 5000
    bad = orders.where(~F.col("amount").between(10, 1000) | (F.round("amount", 2) != F.col("amount"))
                       | ~F.col("status").isin(generate.SHOP_STATUSES)
                       | ~F.col("payment_method").isin(generate.PAYMENT_METHODS)
                       | (F.year("order_date") != 2025)
                       | ~F.col("item_details").rlike(r"^Item ([1-9][0-9]?|100) x[1-5]$")
                       | ~F.col("shipping_address").rlike(r"^[0-9]+ [A-Za-z]+ Street, [A-Za-z ]+, [A-Za-z]+ [0-9]{5}$"))
    assert bad.count() == 0
    second_line = customers.agg(F.avg((F.col("address_line_2") == "").cast("double"))).first()[0]
    assert 0.3 < second_line < 0.7 and customers.where(F.col("address_line_2").isNull()).count() == 0
    assert set(r[0] for r in customers.select("country").distinct().collect()) <= set(generate.SHOP_COUNTRIES)
