"""Reading named Parquet tables from a folder of tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayside.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` (a file, or a folder of part files).

    Where there is none, the daily files ``<folder>/<name>_<date>.parquet`` are read as one table.
    """
    try:
        return spark.read.parquet(table_path(folder, name))
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.read.parquet(table_path(folder, f"{name}_[0-9]*"))


def is_missing_path(error: AnalysisException) -> bool:
    """True when a read failed only because its path or glob matched nothing."""
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass")
    return condition() == "PATH_NOT_FOUND"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType, base_path: str | None = None) -> DataFrame:
    """Scan Parquet at ``path``; a path that does not exist reads as an empty table.

    When ``path`` names some folders of a partitioned table, ``base_path`` is the table's
    own folder, so that the partition columns are kept.

    Only a missing path is forgiven.  Any other read error (a corrupt file, a
    permission problem) propagates, so a broken input never silently turns
    into an empty one.
    """
    try:
        return spark.read.options(**({"basePath": base_path} if base_path else {})).schema(schema).parquet(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return spark.createDataFrame([], schema)
        raise


def register_views(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """Register each named table of ``folder`` as a temporary view for Spark SQL.

    A view is only a name for the lazy scan, so SQL over it gets the same
    column pruning and filter pushdown into Parquet as the DataFrame API.
    """
    frames = {name: read_table(spark, folder, name) for name in names}
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return frames
