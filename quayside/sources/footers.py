"""Row counts and ranges of Parquet tables from their footers, without reading a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spark pushes aggregates into the file footers only in its newer reader.
FOOTER_CONF = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}


def extent(spark: SparkSession, path: str, column: str) -> DataFrame:
    """(rows, first, last): the number of rows and the smallest and largest value of a number or date column.

    Takes as long as listing the files and reading their footers, however many rows they
    hold.  The settings for this stay in a session of its own.
    """
    session = spark.newSession()
    for key, value in FOOTER_CONF.items():
        session.conf.set(key, value)
    return session.read.parquet(path).agg(F.count("*").alias("rows"), F.min(column).alias("first"), F.max(column).alias("last"))
