"""Seeded generation of daily order lines at any size.

Every random draw is ``xxhash64(seed, tag, keys...)`` of the row's own keys,
so the output depends only on the seed and the parameters, never on how
Spark partitions the work, and no row is produced on the driver.  Orders come
from one ``spark.range`` over all days, so a large day is split over tasks, and
lines from a per-order shuffle of the fixed item catalog held in an array (at most 15
entries), so running totals are computed inside the row without a shuffle.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.calendar import as_date
from quayside.session import new_work_dir, table_path
from quayside.sinks.files import write_parquet
from quayside.sources.schemas import DIM_CUSTOMER
from quayside.sources.tables import read_parquet_or_empty

# Order statuses the lake's order system emits.
ORDER_STATUSES = ["shipped", "pending", "cancelled", "new", "other"]
# Customer segments used when a customer is not in the dimension.
SEGMENTS = ["Premium", "Standard", "Budget", "Enterprise"]
# The fixed item catalog: (item_id, item_name).
ITEMS = [
    ("G-101", "Enamel Teapot"), ("G-102", "Linen Apron"), ("G-103", "Oak Breadboard"), ("G-104", "Copper Whisk"),
    ("G-105", "Beeswax Candle"), ("G-106", "Wool Blanket"), ("G-107", "Herb Planter"), ("G-108", "Garden Twine"),
    ("G-109", "Rain Gauge"), ("G-110", "Seed Tray"), ("G-111", "Storm Lantern"), ("G-112", "Willow Basket"),
    ("G-113", "Boot Brush"), ("G-114", "Slate Coaster"), ("G-115", "Jam Funnel"),
]
# Invented name parts for customer names drawn per order.
FIRST_NAMES = ["Avela", "Borin", "Cesly", "Darno", "Elwin", "Fiora", "Galen", "Hesta", "Ivo", "Jorna", "Kelis", "Lunet"]
LAST_NAMES = ["Ashcombe", "Brightwater", "Cole", "Dunmore", "Everly", "Fairholt", "Greaves", "Hollis", "Ivers",
              "Jessop", "Kendrick", "Larch"]

ORDER_ID_BASE = 100_000
ORDER_ID_SPAN = 900_000
DEFAULT_CUSTOMER_RANGE = (1000, 9999)
OUTPUT_COLUMNS = ["order_id", "customer_id", "customer_name", "customer_segment", "order_status", "item_id",
                  "item_name", "item_price", "total", "ds"]


def _draw(seed: int, tag: str, *keys: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(tag), *keys)


def _uniform(seed: int, tag: str, low: Column | int, high: Column | int, *keys: Column) -> Column:
    """Integer drawn uniformly from [low, high] (inclusive) for the row's keys."""
    low, high = F.lit(low) if isinstance(low, int) else low, F.lit(high) if isinstance(high, int) else high
    return low + F.pmod(_draw(seed, tag, *keys), high - low + F.lit(1))


def _pick(seed: int, tag: str, values: list[str], *keys: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), _uniform(seed, tag, 1, len(values), *keys).cast("int"))


def _coprime_multiplier(span: int) -> int:
    a = 7919
    while math.gcd(a, span) != 1:
        a += 2
    return a


def generate_lines(spark: SparkSession, dim: DataFrame, start: str | dt.date, end: str | dt.date, seed: int,
                   orders_per_day: tuple[int, int] = (200, 500),
                   customer_range: tuple[int, int] | None = None) -> DataFrame:
    """Order lines for every day of [start, end]: 1 to 5 distinct items per order.

    Order ids are unique: a bijection (multiplication by a number coprime to
    the span) of each order's position.  Customer ids are drawn from
    ``customer_range`` (default: the dimension's id range); the segment is the
    dimension's when the customer is in it (NULL stays NULL), otherwise drawn.
    ``total`` is the running sum of the order's item prices, in cents.
    """
    first, last = as_date(start), as_date(end)
    low_orders, high_orders = orders_per_day
    days = (last - first).days + 1
    span = max(ORDER_ID_SPAN, days * high_orders)
    multiplier = _coprime_multiplier(span)
    if customer_range is None:
        bounds = dim.agg(F.min("customer_id"), F.max("customer_id")).first()
        customer_range = (bounds[0], bounds[1]) if bounds[0] is not None else DEFAULT_CUSTOMER_RANGE

    # Each day has room for the most orders; those beyond the day's own number are left out.
    orders = (spark.range(days * high_orders)
              .select(F.date_add(F.lit(first), F.floor(F.col("id") / high_orders).cast("int")).alias("ds"), F.col("id").alias("key"))
              .where(F.col("key") % high_orders < _uniform(seed, "orders", low_orders, high_orders, F.col("ds"))))
    key = F.col("key")
    orders = orders.select(
        "ds", "key",
        (F.lit(ORDER_ID_BASE) + F.pmod(key * F.lit(multiplier) + F.lit(seed % span), F.lit(span))).alias("order_id"),
        _uniform(seed, "customer", customer_range[0], customer_range[1], key).alias("customer_id"),
        F.concat_ws(" ", _pick(seed, "first", FIRST_NAMES, key), _pick(seed, "last", LAST_NAMES, key))
        .alias("customer_name"),
        _pick(seed, "segment", SEGMENTS, key).alias("drawn_segment"),
        _pick(seed, "status", ORDER_STATUSES, key).alias("order_status"),
        _uniform(seed, "items", 1, 5, key).cast("int").alias("n_items"))

    catalog = F.array(*[F.struct(F.lit(i).alias("item_id"), F.lit(n).alias("item_name")) for i, n in ITEMS])
    shuffled = F.array_sort(F.transform(catalog, lambda it: F.struct(
        _draw(seed, "pick", key, it["item_id"]).alias("h"), it["item_id"].alias("item_id"),
        it["item_name"].alias("item_name"),
        _uniform(seed, "price", 1000, 50000, key, it["item_id"]).alias("cents"))))
    chosen = F.slice(shuffled, 1, F.col("n_items"))
    lines = F.transform(chosen, lambda it, i: F.struct(
        it["item_id"].alias("item_id"), it["item_name"].alias("item_name"), it["cents"].alias("cents"),
        F.aggregate(F.slice(chosen, 1, i + 1), F.lit(0).cast("long"), lambda acc, x: acc + x["cents"])
        .alias("total_cents")))
    segments = dim.select("customer_id", F.col("segment").alias("_dim_segment"), F.lit(True).alias("_found"))
    joined = orders.join(segments, "customer_id", "left")  # per order, before its lines are made
    return joined.select("*", F.inline(lines)).select(
        "order_id", "customer_id", "customer_name",
        F.when(F.col("_found"), F.col("_dim_segment")).otherwise(F.col("drawn_segment")).alias("customer_segment"),
        "order_status", "item_id", "item_name",
        (F.col("cents") / F.lit(100.0)).alias("item_price"), (F.col("total_cents") / F.lit(100.0)).alias("total"),
        "ds")


def generate_order_lines(spark: SparkSession, source_dir: str, start: str = "2025-10-01", end: str = "2025-10-31",
                         seed: int = 20251001, output_dir: str | None = None,
                         dim_path: str | None = None) -> DataFrame:
    """Generate the lines, write one Parquet folder per day (ZSTD) and read them back.

    The ``rebalance`` hint lets adaptive execution split a large day over
    several files instead of writing each day from a single task.

    The dimension is read from ``dim_path`` (default: the folder's dim_customer);
    a missing dimension counts as empty.
    """
    out = output_dir or new_work_dir(spark, "generated_order_lines")
    dim = read_parquet_or_empty(spark, dim_path or table_path(source_dir, "dim_customer"), DIM_CUSTOMER)
    lines = generate_lines(spark, dim, start, end, seed)
    write_parquet(lines.hint("rebalance", "ds"), out, partition_by=["ds"])
    schema = ("order_id long, customer_id long, customer_name string, customer_segment string, order_status string, "
              "item_id string, item_name string, item_price double, total double, ds date")
    return spark.read.schema(schema).parquet(out).select(*OUTPUT_COLUMNS)


# ------------------------------------------------ customer and shop tables

# Values of the lake customer dimension's descriptive columns.
CUSTOMER_TYPES = ["B2B", "B2C", "Wholesale"]
LOYALTY_TIERS = ["Gold", "Silver", "Bronze", "New"]
REGIONS = ["North", "South", "East", "West", "Central"]
ACQUISITION_CHANNELS = ["Online", "Referral", "Direct", "Partner", "Social Media", "Email Campaign"]
# Values of the shop's customer and order columns.
SHOP_SEGMENTS = ["high_value", "medium_value", "low_value", "undefined"]
SHOP_COUNTRIES = ["USA", "Canada", "Mexico", "Brazil", "Argentina"]
SHOP_STATUSES = ["pending", "shipped", "delivered", "cancelled"]
PAYMENT_METHODS = ["credit_card", "paypal", "bank_transfer"]
# Invented place and street names for addresses.
CITIES = ["Alder Falls", "Brookmere", "Cedar Point", "Dunwick", "Eastholm", "Fernvale", "Glenport", "Harrowgate"]
STATES = ["Avalon", "Brenmoor", "Calder", "Dorrin", "Estmark", "Farrow"]
STREETS = ["Oak", "Mill", "Lake", "Hill", "Station", "Church", "Park", "River"]

ACTIVE_WITHIN_DAYS = 180  # a customer is active when the last order is at most this many days old


def _name(seed: int, key: Column) -> Column:
    return F.concat_ws(" ", _pick(seed, "first", FIRST_NAMES, key), _pick(seed, "last", LAST_NAMES, key))


def _money(seed: int, tag: str, low: int, high: int, key: Column) -> Column:
    """An amount in [low, high] with two decimals."""
    return _uniform(seed, tag, low * 100, high * 100, key) / F.lit(100.0)


def _street_address(seed: int, tag: str, key: Column) -> Column:
    return F.format_string("%d %s Street", _uniform(seed, tag + "number", 1, 9999, key),
                           _pick(seed, tag + "street", STREETS, key))


def _zip(seed: int, tag: str, key: Column) -> Column:
    return F.lpad(_uniform(seed, tag, 501, 99950, key).cast("string"), 5, "0")


def generate_customer_dimension(spark: SparkSession, customers: int, seed: int, as_of: str | dt.date,
                                id_range: tuple[int, int] = DEFAULT_CUSTOMER_RANGE) -> DataFrame:
    """A lake customer dimension of ``customers`` rows with unique ids sampled from ``id_range``.

    Ids are ``low + (a * n + b) mod span`` for row n, with ``a`` coprime to
    the span, so they are distinct without any shuffle; the range must hold
    at least ``customers`` ids.  Recency is derived from ``as_of``:
    acquisition within the three years before it, last order between
    acquisition and ``as_of``, active when that order is at most 180 days old;
    the average order value is lifetime value over order count, to the cent.
    """
    low, high = id_range
    span = high - low + 1
    if customers > span:
        raise ValueError(f"id range {id_range} holds fewer than {customers} ids")
    extract = as_date(as_of)
    a = _coprime_multiplier(span)
    key = F.col("id")
    acquired = F.date_sub(F.lit(extract), _uniform(seed, "acquired", 1, 3 * 365, key).cast("int"))
    rows = spark.range(customers).select(
        (F.lit(low) + F.pmod(key * F.lit(a) + F.lit(seed % span), F.lit(span))).alias("customer_id"),
        _name(seed, key).alias("customer_name"),
        F.format_string("customer%d@example.com", key).alias("email"),
        F.format_string("(%03d) %03d-%04d", _uniform(seed, "area", 200, 999, key),
                        _uniform(seed, "exchange", 200, 999, key), _uniform(seed, "line", 0, 9999, key))
        .alias("phone"),
        _pick(seed, "segment", SEGMENTS, key).alias("segment"),
        _pick(seed, "type", CUSTOMER_TYPES, key).alias("customer_type"),
        _pick(seed, "tier", LOYALTY_TIERS, key).alias("loyalty_tier"),
        _pick(seed, "city", CITIES, key).alias("city"), _pick(seed, "state", STATES, key).alias("state"),
        F.lit("USA").alias("country"), _zip(seed, "zip", key).alias("zip_code"),
        _pick(seed, "region", REGIONS, key).alias("region"),
        acquired.alias("acquisition_date"),
        _pick(seed, "channel", ACQUISITION_CHANNELS, key).alias("acquisition_channel"),
        _name(seed + 1, key).alias("account_manager"),
        _money(seed, "credit", 1000, 100000, key).alias("credit_limit"),
        _money(seed, "ltv", 100, 50000, key).alias("lifetime_value"),
        _uniform(seed, "orders", 1, 500, key).alias("total_orders"),
        F.date_add(acquired, F.pmod(_draw(seed, "last", key),
                                    F.datediff(F.lit(extract), acquired) + F.lit(1)).cast("int"))
        .alias("last_order_date"))
    days = F.datediff(F.lit(extract), F.col("last_order_date"))
    return rows.select(
        *[c for c in rows.columns if c not in ("credit_limit", "lifetime_value", "total_orders", "last_order_date")],
        (days <= ACTIVE_WITHIN_DAYS).alias("is_active"), "credit_limit", "lifetime_value",
        F.bround(F.col("lifetime_value") / F.col("total_orders"), 2).alias("average_order_value"),
        "total_orders", "last_order_date", days.alias("days_since_last_order")
    ).select(*DIM_CUSTOMER.fieldNames())


def generate_shop_customers(spark: SparkSession, customers: int, seed: int) -> DataFrame:
    """Shop customers 1..``customers`` with contact details, country, segment and registration day.

    About half of them have a second address line; the others carry an empty
    string there, not NULL.
    """
    key = F.col("id")
    return spark.range(1, customers + 1).select(
        key.alias("customer_id"), _pick(seed, "first", FIRST_NAMES, key).alias("first_name"),
        _pick(seed, "last", LAST_NAMES, key).alias("last_name"),
        F.format_string("shopper%d@example.com", key).alias("email"),
        F.format_string("%03d-%03d-%04d", _uniform(seed, "area", 200, 999, key),
                        _uniform(seed, "exchange", 200, 999, key), _uniform(seed, "line", 0, 9999, key))
        .alias("phone"),
        _street_address(seed, "home", key).alias("address_line_1"),
        F.when(F.pmod(_draw(seed, "second", key), F.lit(2)) == 0,
               F.format_string("Apt. %d", _uniform(seed, "apt", 1, 999, key))).otherwise(F.lit(""))
        .alias("address_line_2"),
        _pick(seed, "city", CITIES, key).alias("city"), _pick(seed, "state", STATES, key).alias("state"),
        _zip(seed, "zip", key).alias("zip_code"), _pick(seed, "country", SHOP_COUNTRIES, key).alias("country"),
        _pick(seed, "segment", SHOP_SEGMENTS, key).alias("segment"),
        F.date_add(F.lit(dt.date(2020, 1, 1)), _uniform(seed, "registered", 0, 2191, key).cast("int"))
        .alias("registration_date"))


def generate_shop_orders(spark: SparkSession, orders: int, customers: int, seed: int, year: int = 2025) -> DataFrame:
    """Shop orders 1..``orders``, each for a customer among 1..``customers`` (all of which exist)."""
    key = F.col("id")

    def address(tag: str) -> Column:
        return F.format_string("%s, %s, %s %s", _street_address(seed, tag, key), _pick(seed, tag + "city", CITIES, key),
                               _pick(seed, tag + "state", STATES, key), _zip(seed, tag + "zip", key))

    first_day = dt.date(year, 1, 1)
    days_in_year = (dt.date(year + 1, 1, 1) - first_day).days
    return spark.range(1, orders + 1).select(
        key.alias("order_id"), _uniform(seed, "customer", 1, customers, key).alias("customer_id"),
        F.date_add(F.lit(first_day), _uniform(seed, "day", 0, days_in_year - 1, key).cast("int")).alias("order_date"),
        _money(seed, "amount", 10, 1000, key).alias("amount"),
        _pick(seed, "status", SHOP_STATUSES, key).alias("status"),
        _pick(seed, "payment", PAYMENT_METHODS, key).alias("payment_method"),
        address("ship").alias("shipping_address"), address("bill").alias("billing_address"),
        F.format_string("Item %d x%d", _uniform(seed, "item", 1, 100, key), _uniform(seed, "qty", 1, 5, key))
        .alias("item_details"))


def _id_range_for(customers: int) -> tuple[int, int]:
    """Ids from 1000 upward, with room for about nine ids per five customers (at least 9,000)."""
    low, high = DEFAULT_CUSTOMER_RANGE
    span = max(high - low + 1, -(-customers * 9 // 5))
    return low, low + span - 1


def generate_customer_dimension_like(spark: SparkSession, source_dir: str, seed: int = 20251231,
                                     as_of: str = "2025-12-31", output_dir: str | None = None) -> DataFrame:
    """Generate a customer dimension as large as the folder's dim_customer, write it as ZSTD Parquet, read it back."""
    out = output_dir or new_work_dir(spark, "generated_dim_customer")
    size = read_parquet_or_empty(spark, table_path(source_dir, "dim_customer"), DIM_CUSTOMER).count()
    write_parquet(generate_customer_dimension(spark, size, seed, as_of, _id_range_for(size)), out)
    return spark.read.schema(DIM_CUSTOMER).parquet(out)


def generate_shop_tables_like(spark: SparkSession, source_dir: str, seed: int = 2025,
                              output_dir: str | None = None) -> DataFrame:
    """Generate shop customers and orders as large as the folder's shop tables; write both, return the orders.

    Every generated order names a generated customer.
    """
    out = output_dir or new_work_dir(spark, "generated_shop")
    customers = spark.read.parquet(table_path(source_dir, "shop_customers")).count()
    orders = spark.read.parquet(table_path(source_dir, "shop_orders")).count()
    write_parquet(generate_shop_customers(spark, customers, seed), f"{out}/customers")
    write_parquet(generate_shop_orders(spark, orders, max(customers, 1), seed), f"{out}/orders")
    return spark.read.parquet(f"{out}/orders")
