"""Calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date, name: str = "ds") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    Generated by ``spark.range`` on the executors, not listed on the driver.
    """
    first, last = as_date(start), as_date(end)
    days = (last - first).days + 1
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))
