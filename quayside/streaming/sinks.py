"""Tables behind the update-mode aggregations.

Each micro-batch's changed groups (complete current values, as update mode emits
them) are written under ``batch_id=<n>``.  Writing a batch replaces only its own
folders, so a batch repeated after a crash overwrites its first attempt.  Readers
take the newest row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.sinks.files import write_parquet
from quayside.sources.tables import read_parquet_or_empty

BATCH = "batch_id"


class UpdateTable:
    """The newest row of each key among the updates of all batches.

    ``schema`` lists the output columns, ``keys`` the grouping columns, and
    ``partition_by`` those keys that also lay the table out in folders.
    """

    def __init__(self, path: str, schema: T.StructType, keys: list[str], partition_by: list[str] | None = None):
        self.path, self.schema, self.keys, self.partition_by = path, schema, list(keys), list(partition_by or [])

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: store one micro-batch's changed groups."""
        rows = updates.select(*self.schema.fieldNames()).withColumn(BATCH, F.lit(batch_id).cast("long"))
        if self.partition_by:
            # Else every task would write a file into nearly every folder. Streams run without adaptive
            # execution, which a rebalance would need.
            rows = rows.repartition(*self.partition_by)
        write_parquet(rows, self.path, partition_by=[*self.partition_by, BATCH], dynamic_overwrite=True)

    def updates(self, spark: SparkSession) -> DataFrame:
        """Every update with its ``batch_id``."""
        values = [f for f in self.schema.fields if f.name not in self.partition_by]
        parts = [self.schema[c] for c in self.partition_by]
        return read_parquet_or_empty(spark, self.path, T.StructType([*values, *parts, T.StructField(BATCH, T.LongType())]))

    def current(self, spark: SparkSession) -> DataFrame:
        """The table as of the last batch."""
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = self.updates(spark).groupBy(*self.keys).agg(F.max_by(F.struct(*values), BATCH).alias("newest"))
        return newest.select(*self.keys, "newest.*").select(*self.schema.fieldNames())
