"""File writers.

Every writer produces a folder of part files written in parallel by the
tasks of the final stage, rather than one named file written by one process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: A file whose values may hold line breaks is read by one task, so no CSV file grows beyond this.
CSV_ROWS_PER_FILE = 500_000

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_parquet(df: DataFrame, path: str, *, compression: str = "zstd",
                  partition_by: list[str] | None = None, mode: str = "overwrite",
                  dynamic_overwrite: bool = False) -> None:
    """Write Parquet, optionally one folder per partition value.

    ``dynamic_overwrite`` replaces only the partition folders present in
    ``df`` and keeps every other partition of an existing dataset.
    """
    writer = df.write.mode(mode).option("compression", compression)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
              delimiter: str = ",", mode: str = "overwrite", rows_per_file: int = 0) -> None:
    """Write CSV with a header, quoting so that values round-trip unchanged.

    With ``rows_per_file``, a task starts a new file after so many rows.
    """
    writer = df.write.mode(mode).options(**CSV_WRITE_OPTIONS, sep=delimiter, maxRecordsPerFile=rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_json(df: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write JSON Lines: one object per row; NULL fields are written as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
