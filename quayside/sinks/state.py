"""Progress markers for incremental jobs, kept on shared storage.

A marker is a JSON record ``{"last_ds": "YYYY-MM-DD"}``.  Each advance is
appended as a new record (written by a committed Spark job, so it appears
whole or not at all) and the current marker is the largest recorded date.  A
crash can therefore never erase an older marker.  A folder holding a single
``meta.json`` in the same format is accepted as the starting state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quayside.sources.tables import is_missing_path

DEFAULT_MARKER = dt.date(2024, 1, 1)


class MarkerStore:
    """Append-only store of a date high-water mark in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, default: dt.date = DEFAULT_MARKER):
        self.spark, self.folder, self.default = spark, folder, default

    def read(self) -> dt.date:
        """The current marker, or the default when no state exists yet."""
        try:
            records = self.spark.read.schema("last_ds string").json(self.folder)
        except AnalysisException as error:
            if is_missing_path(error):
                return self.default
            raise
        latest = records.agg(F.max(F.to_date("last_ds"))).first()[0]
        return latest or self.default

    def save(self, marker: dt.date) -> None:
        """Record ``marker`` as the new high-water mark."""
        record = self.spark.createDataFrame([(marker.isoformat(),)], "last_ds string")
        record.coalesce(1).write.mode("append").json(self.folder)
