"""Ranking within groups.

``top_k_per_group`` is a window ``row_number`` followed by a filter on the
rank; Spark plans it with ``WindowGroupLimit``, which keeps at most k rows
per group on each map task before the shuffle, so even a group holding a
third of all rows sends only k rows per task across the network.

``rank_within_groups`` numbers *every* row of a group.  A window partitioned
by the group key would sort a whole group inside one task, which does not
scale when there are few groups (five countries, say) and many rows.  It
instead range-partitions on (group, order) so a large group spreads over many
tasks, numbers rows inside each task, and adds the row counts of the same
group in earlier tasks, a table of at most (tasks + groups) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import ensure_checkpoint_dir


def top_k_per_group(df: DataFrame, group_cols: list[str], order_by: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order_by``, numbered 1..k.

    ``order_by`` should end with a unique tie-break so the result is repeatable.
    NULL group values form one group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_within_groups(df: DataFrame, group_cols: list[str], order_by: list[Column],
                       rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Number every row 1, 2, ... within its group under ``order_by``.

    Gives the same result as ``row_number()`` over a window partitioned by
    ``group_cols``, without putting a whole group into one task.  ``order_by``
    must be a total order within each group (end it with a unique key), or
    tied rows are numbered in an arbitrary but consistent way.  The sorted
    rows are checkpointed, so their numbering survives executor loss and is
    read once by both the offset calculation and the final projection.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.asc_nulls_first(g) for g in group_cols] + list(order_by)
    ordered = (df.repartitionByRange(parts, *sort_keys)
               .sortWithinPartitions(*sort_keys)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)

    # Rows of one group are contiguous inside a task, and the ids of a task are
    # consecutive, so a row's place in its group there is _pos - first + 1.
    keys = [F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)]
    gnames = [f"_g{i}" for i in range(len(group_cols))]
    pieces = ordered.groupBy(F.col("_part").alias("_p"), *keys).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = (Window.partitionBy(*gnames).orderBy("_p")
               .rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))

    cond = [F.col("_part") == F.col("_p")] + [F.col(g).eqNullSafe(F.col(n)) for g, n in zip(group_cols, gnames)]
    rank = (F.col("_pos") - F.col("_first") + F.col("_before") + F.lit(1)).cast("int")
    return ordered.join(pieces, cond, "inner").select(*df.columns, rank.alias(rank_col))
