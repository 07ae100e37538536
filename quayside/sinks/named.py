"""Files with known names, such as one ``orders_2025-10.parquet`` for each month.

Spark names the files it writes itself.  Here the rows of each name are written by one
task into a staging folder, and the finished files are then renamed into place, each at
once.  A reader therefore sees a file's earlier version or the whole new one, and files
of other names stay as they are.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from quayside.sinks.files import write_csv, write_parquet

_NAME = "_file_name"


def _file_context(spark: SparkSession, folder: str):
    """Hadoop's access to the store of ``folder``, which may be local, HDFS or an object store."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    return hadoop, hadoop.FileContext.getFileContext(hadoop.Path(folder).toUri(), spark._jsc.hadoopConfiguration())


def _write(rows: DataFrame, path: str, fmt: str, partition_by: list[str] | None = None) -> None:
    {"csv": write_csv, "parquet": write_parquet}[fmt](rows, path, partition_by=partition_by)


def write_named_files(df: DataFrame, name: Column, folder: str, fmt: str, *, order_by: list[str] | None = None,
                      also: list[str] | None = None) -> list[str]:
    """Write ``df`` as one file ``<name>.<fmt>`` ('csv' or 'parquet') for each value of ``name``; returns the names.

    Rows are sorted by ``order_by`` within their file.  Names in ``also`` get a file even if
    no row has them: a CSV file with only its header, or a Parquet file without rows.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    named = df.withColumn(_NAME, name).repartition(_NAME)
    if order_by:
        named = named.sortWithinPartitions(_NAME, *order_by)
    _write(named, f"{staging}/filled", fmt, [_NAME])
    hadoop, files = _file_context(spark, folder)
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    written = []

    def place(pattern: str, called: str | None = None) -> None:
        for status in files.util().globStatus(hadoop.Path(pattern)) or []:
            file_name = called or unquote(status.getPath().getParent().getName().split("=", 1)[1])
            files.rename(status.getPath(), hadoop.Path(f"{folder.rstrip('/')}/{file_name}.{fmt}"), overwrite)
            written.append(file_name)

    place(f"{staging}/filled/{_NAME}=*/part-*")
    for number, missing in enumerate(sorted(set(also or []) - set(written))):
        _write(df.limit(0).coalesce(1), f"{staging}/empty-{number}", fmt)
        place(f"{staging}/empty-{number}/part-*", missing)
    files.delete(hadoop.Path(staging), True)
    return sorted(written)
