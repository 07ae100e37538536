"""Comparing what two publishing jobs wrote, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.calendar import as_date
from quayside.plans.incremental import CHECKED_IN_MARKER, incremental_publish
from quayside.plans.orders import orders_monthly_publish
from quayside.session import new_work_dir
from quayside.sinks.state import MarkerStore

# Both outputs are small: one row per day and status.
RECONCILIATION_SPARK_SQL = """
WITH raw AS (
  SELECT ds, SUM(orders) AS lines, SUM(CAST(ROUND(gross * 100) AS BIGINT)) / 100D AS gross FROM {delta} GROUP BY ALL),
clean AS (
  SELECT ds, SUM(orders) AS lines, SUM(CAST(ROUND(gross * 100) AS BIGINT)) / 100D AS gross FROM {monthly} GROUP BY ALL)
SELECT raw.ds, raw.lines AS raw_lines, COALESCE(clean.lines, 0) AS clean_lines,
       raw.lines - COALESCE(clean.lines, 0) AS dropped_lines, raw.gross AS raw_gross, clean.gross AS clean_gross
FROM raw LEFT JOIN clean ON raw.ds = clean.ds
"""


def reconcile(delta: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per day of ``delta`` (raw lines): lines and gross in both outputs, and the lines that cleaning dropped."""
    return delta.sparkSession.sql(RECONCILIATION_SPARK_SQL, delta=delta, monthly=monthly)


def publish_reconciliation(spark: SparkSession, source_dir: str, marker: str = CHECKED_IN_MARKER) -> DataFrame:
    """Publish the months and the days after the marker, then show per day what cleaning took away."""
    work = new_work_dir(spark, "reconciliation")
    MarkerStore(spark, f"{work}/state").save(as_date(marker))
    return reconcile(incremental_publish(spark, source_dir, work), orders_monthly_publish(spark, source_dir))


# ------------------------------------------------------------ reference SQL

PUBLISH_RECONCILIATION_SQL = """
SELECT ds, COUNT(*) AS raw_lines, COUNT(*) FILTER (WHERE total >= 0) AS clean_lines,
       COUNT(*) - COUNT(*) FILTER (WHERE total >= 0) AS dropped_lines,
       SUM(CAST(ROUND(total * 100) AS BIGINT)) / 100.0 AS raw_gross,
       SUM(CAST(ROUND(total * 100) AS BIGINT)) FILTER (WHERE total >= 0) / 100.0 AS clean_gross
FROM order_lines WHERE ds > DATE '2025-10-31' GROUP BY ds
"""
