"""Data-quality checks: rule counts, a publishing gate and key checks.

Checks are single distributed aggregations; only their one-row result
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """Raised when a dataset breaks a rule and must not be published."""


def rule_counts(df: DataFrame, rules: dict[str, Column], row_count: str | None = None) -> DataFrame:
    """One row: for each named rule, how many rows break it (0, never NULL, if none).

    A rule is a boolean column that is true for a breaking row; NULL does not
    count as breaking.  ``row_count`` adds a column counting all rows.
    """
    aggs = [F.count(F.lit(1)).alias(row_count)] if row_count else []
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()]
    return df.agg(*aggs)


def enforce(counts: Row, rules: list[str], row_count: str | None = None) -> Row:
    """Raise ``QualityGateError`` unless every rule count is 0 (and rows exist)."""
    if row_count is not None and not counts[row_count]:
        raise QualityGateError("no rows left to publish after cleaning")
    broken = {r: counts[r] for r in rules if counts[r]}
    if broken:
        raise QualityGateError(f"quality rules broken: {broken}")
    return counts


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows (table_name, key_value, rows) for a NULL key or a key on several rows.

    The key is rendered as text (integers in plain decimal).  A NULL key gives
    one row counting the NULL-key rows.  The aggregation is partial before the
    shuffle, so one key on a third of all rows costs one row per task.
    """
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("rows"))
    return (counts.where(F.col("_key").isNull() | (F.col("rows") > 1))
            .select(F.lit(table_name).alias("table_name"),
                    F.col("_key").cast("string").alias("key_value"),
                    F.col("rows")))


def require_primary_key(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``QualityGateError`` if ``key`` is NULL or repeated anywhere in ``df``."""
    bad = key_violations(df, key, table_name).limit(5).collect()
    if bad:
        raise QualityGateError(
            f"primary key {table_name}.{key} violated: "
            + ", ".join(f"{r.key_value!r} x{r.rows}" for r in bad))
