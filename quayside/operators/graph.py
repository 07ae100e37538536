"""Connected components of records linked by edges or through shared keys.

Each round, every node takes the neighbour (or itself) with the smallest hash
for that round, and the edges are rewritten between the nodes so chosen.  The
graph shrinks by a constant share each round whatever the order of the node
names, so the rounds grow with the logarithm of its size.  Once one file holds
all edges that are left, one task links them without more rounds.  Then
the choices are followed back to the nodes of the first round.  A round's
choices and edges are checkpointed: a lost executor repeats at most that round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.session import ensure_checkpoint_dir

#: Edges or choices in one file of a checkpoint.
ROWS_PER_FILE = 200_000


def _saved(df: DataFrame, most_rows: int) -> DataFrame:
    """A checkpoint of ``df``, which has at most so many rows, in no more files than they fill.

    The graph shrinks each round; files for every shuffle partition would soon hold a few
    rows each, and cost a task each time they are read.
    """
    files = most_rows // ROWS_PER_FILE + 1
    few = files < int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.coalesce(files) if few else df).checkpoint()


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, next) for all nodes of the edges (a, b); ``next`` is the same node for all that are connected."""
    above = {}

    def top(node):
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    kind = None
    for batch in batches:
        kind = batch.schema.field("a").type
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            above[top(a)] = top(b)
    if kind is not None:
        nodes = list(above)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array([top(n) for n in nodes], kind)], ["node", "next"])


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in ``edges`` (columns a and b, of one type).

    ``component`` is the smallest node of the connected set.  An edge from a node
    to itself, or to null, only names the node; edges of null alone are skipped.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b")
    saved = edges.where("a is not null or b is not null").select(
        F.coalesce("a", "b").alias("a"), F.coalesce("b", "a").alias("b")).distinct().checkpoint()
    live = saved.where("a <> b")
    choices = []
    while size := live.count():
        if size <= ROWS_PER_FILE:
            node = live.schema["a"].dataType
            found = live.select("a", "b").coalesce(1).mapInArrow(_linked, T.StructType([T.StructField("node", node), T.StructField("next", node)]))
            choices.append((_saved(found, 2 * size), 2 * size))
            break
        ranked = lambda c, r=len(choices): F.struct(F.xxhash64(F.lit(r), c).alias("rank"), F.col(c).alias("node"))
        both = live.select("a", "b").union(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        chosen = _saved(both.groupBy("a").agg(F.min(ranked("b")).alias("near"))
                        .select(F.col("a").alias("node"), F.least(ranked("a"), "near")["node"].alias("next")), 2 * size)
        left, right = (chosen.select(F.col("node").alias(c), F.col("next").alias(f"next_{c}")) for c in "ab")
        live = _saved(live.join(left, "a").join(right, "b").select(F.least("next_a", "next_b").alias("a"),
                                                                   F.greatest("next_a", "next_b").alias("b"))
                      .where("a <> b").distinct(), size)
        choices.append((chosen, 2 * size))
    nodes = saved.select(F.col("a").alias("node")).union(saved.select("b")).distinct()
    if not choices:
        return nodes.select("node", F.col("node").alias("component"))
    roots = choices.pop()[0].withColumnRenamed("next", "root")
    while choices:
        further = roots.select(F.col("node").alias("next"), "root")
        chosen, size = choices.pop()
        # Saved at each step: one plan for all steps would grow with their number, and the driver's memory with it.
        roots = _saved(chosen.join(further, "next", "left").select("node", F.coalesce("root", "next").alias("root")), size)
    # A node whose choice was itself in the last round it took part in is its own root.
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    named = roots.join(smallest, "root").select("node", "component")
    return nodes.join(named, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def components_by_key(memberships: DataFrame) -> DataFrame:
    """(node, component) for every node of ``memberships`` (columns node, key) with a key; nodes sharing a key are linked.

    Each node is linked to the smallest node of its key, so a key shared by n
    nodes gives n edges rather than their pairs.
    """
    links = memberships.select("node", "key").where("node is not null and key is not null").distinct()
    smallest = links.groupBy("key").agg(F.min("node").alias("first"))
    return connected_components(links.join(smallest, "key").select(F.col("node").alias("a"), F.col("first").alias("b")))


def component_sizes(assigned: DataFrame, component: str = "component") -> DataFrame:
    """``assigned`` with a ``size`` column: rows sharing its component.

    The rows are checkpointed first, since counting and joining both read them.
    """
    ensure_checkpoint_dir(assigned.sparkSession)
    assigned = assigned.checkpoint()
    sizes = assigned.groupBy(component).agg(F.count(F.lit(1)).alias("size"))
    return assigned.join(sizes, component)
