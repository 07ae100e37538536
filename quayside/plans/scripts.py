"""Running an analyst's SQL script over published files, and keeping every result.

The script is plain text in Spark SQL.  It names its inputs by path or glob, as in
``SELECT * FROM parquet.`/data/raw/orders_*.parquet` ``, and its parameters as ``:name``.
The values of the parameters are bound, never pasted into the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.sinks.files import write_parquet

_END = re.compile(r";[ \t]*(?:\n|$)")


@dataclass(frozen=True)
class Result:
    """A statement's number in the script, from 1, where its rows are stored, their number and their columns."""

    statement: int
    path: str
    rows: int
    schema: T.StructType


def statements(script: str) -> list[str]:
    """The statements of a script; each ends with a semicolon at the end of a line."""
    return [text.strip() for text in _END.split(script) if re.sub(r"--[^\n]*", "", text).strip()]


def run_script(spark: SparkSession, script: str, output_dir: str, parameters: dict | None = None) -> list[Result]:
    """Run all statements in order and store the rows of each under ``<output_dir>/<number>``.

    Statements that return no columns, such as ``CREATE TEMPORARY VIEW``, only take effect.
    The rows of the others are counted while they are written.
    The views that a script makes live in a session of their own, so that scripts running at
    once, or one after another, don't see each other's.  The first failing statement stops
    the script; earlier results stay.
    """
    session = spark.newSession()
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled", "spark.sql.shuffle.partitions"):
        session.conf.set(key, spark.conf.get(key))
    results = []
    for number, text in enumerate(statements(script), 1):
        used = {name: value for name, value in (parameters or {}).items() if re.search(rf":{name}\b", text)}
        rows = session.sql(text, used) if used else session.sql(text)
        if rows.columns:
            path, counted = f"{output_dir.rstrip('/')}/{number}", Observation()
            write_parquet(rows.observe(counted, F.count(F.lit(1)).alias("rows")), path)
            results.append(Result(number, path, counted.get["rows"], rows.schema))
    return results


def summary(spark: SparkSession, results: list[Result], amount: str = "gross") -> DataFrame:
    """(statement, rows, <amount>): the stored rows of each statement and the sum of that column, null if it has none.

    Only the stored amounts are read; results without that column are not.
    """
    out = spark.createDataFrame([], f"statement int, rows bigint, `{amount}` double")
    for result in results:
        if amount in result.schema.names:
            total = spark.read.schema(result.schema).parquet(result.path).agg(F.sum(amount).cast("double"))
        else:
            total = spark.range(1).select(F.lit(None).cast("double"))
        out = out.union(total.select(F.lit(result.statement), F.lit(result.rows), "*"))
    return out
