"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.schemas import ORDER_LINES


def order_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines landing as Parquet files in ``landing_dir``, read as a stream.

    The file source keeps the set of files it has consumed in the query's
    checkpoint, so each landed file is read exactly once across restarts.
    New files are taken oldest first; ``max_files_per_trigger`` bounds the
    size of a micro-batch, which matters when a large backlog is caught up.
    The watermarked jobs (hourly windows, dedup) drop lines older than their
    watermark, so with a bound the files must land in arrival order, one
    landing after another, for every line to count.
    """
    reader = spark.readStream.schema(ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
