"""Running totals within groups of any size.

A window partitioned by the group alone sorts a whole group in one task.  Here the rows
are range-partitioned by group and order, so a large group spreads over many tasks.  Each
task sums its own stretch, and the totals of the group's earlier stretches are added: a
table of at most tasks + groups rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.columns import free_names
from quayside.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, group_cols: list[str], order_by: list[str], totals: dict[str, Column],
                   previous: dict[str, str] | None = None, num_partitions: int | None = None) -> DataFrame:
    """``df`` with a running sum for each entry of ``totals`` and the row before's value for each of ``previous``.

    Rows are taken in ascending order of ``order_by``, which must be a total order within a
    group.  A sum includes its own row and skips nulls.  ``previous`` maps new columns to
    columns of ``df``; the first row of a group has null there.  The dealt rows are
    checkpointed, so that an executor's loss cannot deal them anew.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    previous = previous or {}
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stretch, at, last, *sums = free_names(df, "stretch", "at", "last", *[f"before_{i}" for i in range(len(totals))])
    order = [*group_cols, *order_by]
    dealt = df.select("*", *[value.alias(s) for s, value in zip(sums, totals.values(), strict=True)])
    dealt = dealt.repartitionByRange(parts, *order).withColumn(stretch, F.spark_partition_id()).checkpoint()

    ends = F.max_by(F.struct(*[F.col(c).alias(n) for n, c in previous.items()]) if previous else F.lit(0), F.struct(*order_by)).alias(last)
    chunks = dealt.groupBy(*group_cols, F.col(stretch).alias(at)).agg(*[F.sum(s).alias(f"_{s}") for s in sums], ends)
    earlier = Window.partitionBy(*group_cols).orderBy(at)
    carried = chunks.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)], at,
                            *[F.coalesce(F.sum(f"_{s}").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_{s}") for s in sums],
                            F.lag(last).over(earlier).alias(last))
    same = F.col(stretch) == F.col(at)
    for i, g in enumerate(group_cols):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    own = Window.partitionBy(stretch, *group_cols).orderBy(*order_by)
    upto = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = dealt.select(*df.columns, stretch, *[F.coalesce(F.sum(s).over(upto), F.lit(0)).alias(s) for s in sums],
                         F.row_number().over(own).alias("_place"), *[F.lag(c).over(own).alias(n) for n, c in previous.items()])
    return local.join(carried, same).select(
        *df.columns, *[(F.col(s) + F.col(f"_{s}")).alias(name) for s, name in zip(sums, totals, strict=True)],
        *[F.when(F.col("_place") > 1, F.col(n)).otherwise(F.col(f"{last}.{n}")).alias(n) for n in previous])
