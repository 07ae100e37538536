"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_price", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("ds", T.DateType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("customer_type", T.StringType()),
    T.StructField("loyalty_tier", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("acquisition_date", T.DateType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("account_manager", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("credit_limit", T.DoubleType()),
    T.StructField("lifetime_value", T.DoubleType()),
    T.StructField("average_order_value", T.DoubleType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("last_order_date", T.DateType()),
    T.StructField("days_since_last_order", T.IntegerType()),
])

RETAIL_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_sku", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
])

PRODUCT_INVENTORY = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("is_active", T.BooleanType()),
])

# Health panel after header normalisation, in file column order.
LIFE_EXPECTANCY = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("life_expectancy", T.DoubleType()),
    T.StructField("adult_mortality", T.DoubleType()),
    T.StructField("infant_deaths", T.LongType()),
    T.StructField("alcohol", T.DoubleType()),
    T.StructField("percentage_expenditure", T.DoubleType()),
    T.StructField("hepatitis_b", T.DoubleType()),
    T.StructField("measles", T.LongType()),
    T.StructField("bmi", T.DoubleType()),
    T.StructField("under_five_deaths", T.LongType()),
    T.StructField("polio", T.DoubleType()),
    T.StructField("total_expenditure", T.DoubleType()),
    T.StructField("diphtheria", T.DoubleType()),
    T.StructField("hiv_aids", T.DoubleType()),
    T.StructField("gdp", T.DoubleType()),
    T.StructField("population", T.DoubleType()),
    T.StructField("thinness_1_19_years", T.DoubleType()),
    T.StructField("thinness_5_9_years", T.DoubleType()),
    T.StructField("income_composition_of_resources", T.DoubleType()),
    T.StructField("schooling", T.DoubleType()),
])

# Column headers of the published life-expectancy CSV files, in file order.
# They carry capitals, spaces, hyphens and a slash ("thinness  1-19 years" has
# two spaces); the panel reader maps them to the snake-case names above.
LIFE_EXPECTANCY_RAW_HEADERS = [
    "Country", "Year", "Status", "Life expectancy", "Adult Mortality",
    "infant deaths", "Alcohol", "percentage expenditure", "Hepatitis B",
    "Measles", "BMI", "under-five deaths", "Polio", "Total expenditure",
    "Diphtheria", "HIV/AIDS", "GDP", "Population", "thinness  1-19 years",
    "thinness 5-9 years", "Income composition of resources", "Schooling",
]

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("shipping_address", T.StringType()),
    T.StructField("billing_address", T.StringType()),
    T.StructField("item_details", T.StringType()),
])
