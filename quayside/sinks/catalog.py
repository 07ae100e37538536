"""Catalog tables with explicit storage locations.

Spark's built-in catalog lives only as long as its session, so every table
here is external: its data sits at an explicit path under a layer folder, and
re-registering that path restores the table in a new session.  Replacing a
table writes a complete new version into a fresh folder first and only then
points the table name at it, so a failed load never leaves a half-written
table behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayside.operators.quality import require_primary_key


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_layer(spark: SparkSession, name: str, location: str) -> None:
    """Create the schema (database) ``name`` stored under ``location`` unless it exists."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION '{location}'")


def _register(spark: SparkSession, table: str, schema: T.StructType, location: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({ddl_columns(schema)}) USING parquet LOCATION '{location}'")


def replace_table(df: DataFrame, table: str, root: str) -> str:
    """Store ``df`` as table ``table`` (``layer.name``), replacing earlier contents.

    The rows are written to a new folder under ``root``; the table is then
    dropped and recreated over that folder.  Returns the data location.
    """
    location = f"{root.rstrip('/')}/{table.replace('.', '/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(location)
    _register(df.sparkSession, table, df.schema, location)
    return location


def load_typed_table(df: DataFrame, table: str, schema: T.StructType, root: str,
                     primary_key: str | None = None) -> str:
    """Drop, recreate and bulk-fill a table with a declared schema.

    Columns are matched to the schema by name and cast to its types; with ANSI
    mode on, a value that does not fit fails the load.  A primary key, if
    given, is checked (no NULL, no repeats) before anything is replaced.  The
    rows are inserted into a staging table over a new folder; only after the
    insert succeeds is ``table`` dropped and recreated over that folder.
    """
    spark = df.sparkSession
    typed = df.to(schema)
    if primary_key:
        require_primary_key(typed, primary_key, table)
    location = f"{root.rstrip('/')}/{table.replace('.', '/')}/v-{uuid.uuid4().hex[:12]}"
    staging = f"{table}__load_{uuid.uuid4().hex[:8]}"
    _register(spark, staging, schema, location)
    try:
        typed.write.insertInto(staging)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
    _register(spark, table, schema, location)
    return location


def store_by_key(df: DataFrame, table: str, key: str, root: str, buckets: int = 64) -> str:
    """Store ``df`` as ``table`` in ``buckets`` files by a hash of ``key``, replacing earlier contents; returns the location.

    Tables stored by the same key and number of buckets join, and are grouped by the key,
    without a shuffle.  Choose enough buckets that one fits into a task.  All rows of a key
    lie in one bucket, so store tables in which no key holds a large share of the rows.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/{table.replace('.', '/')}/v-{uuid.uuid4().hex[:12]}"
    fresh = f"{table}__load_{uuid.uuid4().hex[:8]}"
    # One task for each bucket: else every task would write a file into each of them.
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", location).saveAsTable(fresh)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {table}")
    return location
