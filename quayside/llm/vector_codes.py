"""Compression of vectors to one small code for each part, by k-means with adaptive bounds.

A vector is cut into equal parts, and each part is replaced by the index of the nearest
entry in its codebook.  The codebooks come from rounds of assigning all parts and moving
each entry to the mean of its parts.

Most parts keep their entry from one round to the next, and bounds prove it without
computing distances (Drake and Hamerly's method).  Each part carries an upper bound on the
distance to its own entry, lower bounds for its b next closest entries in order, and one
lower bound for all others.  When the entries move, the bounds move by as much.  Where the
upper bound lies below the lower ones, the entry stands.  Otherwise the distances to the
entries in doubt, or to all, are computed in exact integers.  After each round b shrinks to
what nearly all parts needed.

Components are whole numbers and all sums exact, so results do not depend on how the rows
are dealt.  A round's bounds are written as a table, which the next round reads: a lost
executor repeats only its share of one round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, LongType, ShortType, StructField, StructType

from quayside.session import new_work_dir
from quayside.sources.tables import read_table

#: Whole steps in a unit: a component x becomes floor(STEPS * x).
STEPS = 1024
#: Components from this size on cannot be squared and summed exactly.
TOO_LARGE = 1 << 26
#: Vectors worked on at once in a task.
BLOCK = 4096
#: The share of parts whose bounds the next round's b must hold.
COVERED = 0.99


@dataclass
class Bounds:
    """What is known of the parts at one position: own entry, bound above its distance, and bounds below the others'."""

    own: np.ndarray  # (n,)
    above: np.ndarray  # (n,)
    near: np.ndarray  # (n, b), closest first
    below: np.ndarray  # (n, b)
    others: np.ndarray  # (n,)


def _up(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(np.inf))


def _down(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all parts (n, d) to all entries (k, d) of whole numbers."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * int(largest) ** 2 * parts.shape[1] < 1 << 53:  # then doubles are exact too, and faster
        parts, entries = parts.astype(np.float64), entries.astype(np.float64)
    return ((parts**2).sum(1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(1)).astype(np.int64)


def _own_distance(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((parts - entries) ** 2).sum(-1)


def searched(parts: np.ndarray, entries: np.ndarray, b: int) -> Bounds:
    """The nearest entry of each part, ties to the lower index, with fresh bounds for b more."""
    distances = squared_distances(parts, entries)
    rows = np.arange(len(parts))
    own = distances.argmin(1)
    above = _up(np.sqrt(distances[rows, own]))
    distances[rows, own] = np.iinfo(np.int64).max
    order = np.argpartition(distances, b, 1)[:, : b + 1] if b < len(entries) else np.argsort(distances, 1)
    far = np.take_along_axis(distances, order, 1)
    order = np.take_along_axis(order, (by := np.argsort(far, 1)), 1)
    far = np.sqrt(np.take_along_axis(far, by, 1))
    others = far[:, b] if b < len(entries) - 1 else np.full(len(parts), np.inf)
    return Bounds(own, above, order[:, :b], _down(far[:, :b]), _down(others))


def reassigned(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, old: Bounds, b: int) -> tuple[Bounds, np.ndarray]:
    """Bounds after the entries moved by the distances ``moved``, and how many of the b each part needed (b + 1: all)."""
    own, near = old.own.copy(), old.near[:, :b].copy()
    below = old.below.astype(np.float64)
    others = np.minimum(old.others, below[:, b:].min(1, initial=np.inf)) - moved.max(initial=0)
    below = below[:, :b] - moved[near]
    # The distance to the own entry is cheap, so it is taken anew for every part.
    exact = np.sqrt(_own_distance(parts, entries[own]))
    above, others, below = _up(exact), _down(others), _down(below)
    # least[:, z] is below the distance of every entry from the z-th closest on.
    least = np.minimum.accumulate(np.concatenate([below, others[:, None]], 1)[:, ::-1], 1)[:, ::-1]
    stands = above[:, None] < least
    needed = np.where(stands.any(1), stands.argmax(1), b + 1)
    some = np.flatnonzero((needed > 0) & (needed <= b))
    if len(some):
        # All b + 1 known entries are compared exactly; the others are proven to be farther.
        among = np.concatenate([own[some, None], near[some]], 1)
        far = _own_distance(parts[some, None, :], entries[among])
        order = np.lexsort((among, far), 1)
        among, far = np.take_along_axis(among, order, 1), np.sqrt(np.take_along_axis(far, order, 1))
        own[some], above[some] = among[:, 0], _up(far[:, 0])
        near[some], below[some] = among[:, 1:], _down(far[:, 1:])
    every = np.flatnonzero(needed > b)
    if len(every):
        fresh = searched(parts[every], entries, b)
        own[every], above[every], near[every], below[every], others[every] = fresh.own, fresh.above, fresh.near, fresh.below, fresh.others
    return Bounds(own, above, near, below, others), needed


def _cuts(dimension: int, parts: int) -> list[slice]:
    return [slice(i * dimension // parts, (i + 1) * dimension // parts) for i in range(parts)]


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix).ravel(), kind))


_BOUNDS = [StructField("own", ArrayType(ShortType())), StructField("above", ArrayType(FloatType())),
           StructField("near", ArrayType(ShortType())), StructField("below", ArrayType(FloatType())),
           StructField("others", ArrayType(FloatType())), StructField("needed", ArrayType(ShortType()))]


def _assigned(rows: DataFrame, books: list[np.ndarray], moved: list[np.ndarray] | None, b: int) -> DataFrame:
    """``rows`` with the bounds of every part; ``moved`` is None in the first round, when there are none yet."""
    names = [f.name for f in rows.schema.fields if f.name not in {x.name for x in _BOUNDS}]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(low, BLOCK)
                n = batch.num_rows
                vectors = _matrix(batch.column("vector"), n).astype(np.int64)
                found, used = [], []
                held = {} if moved is None else {f.name: _matrix(batch.column(f.name), n) for f in _BOUNDS}
                for p, cut in enumerate(_cuts(vectors.shape[1], len(books))):
                    if moved is None:
                        found.append(searched(vectors[:, cut], books[p], b))
                        used.append(np.zeros(n, np.int64))
                        continue
                    width = held["near"].shape[1] // len(books)
                    mine = slice(p * width, (p + 1) * width)
                    old = Bounds(held["own"][:, p], held["above"][:, p], held["near"][:, mine], held["below"][:, mine], held["others"][:, p])
                    now, needed = reassigned(vectors[:, cut], books[p], moved[p], old, b)
                    found.append(now)
                    used.append(needed)
                column = lambda name: np.stack([getattr(x, name) for x in found], 1)
                wide = lambda name: np.concatenate([getattr(x, name) for x in found], 1)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in names], _lists(column("own"), pa.int16()), _lists(column("above"), pa.float32()),
                     _lists(wide("near"), pa.int16()), _lists(wide("below"), pa.float32()), _lists(column("others"), pa.float32()),
                     _lists(np.stack(used, 1), pa.int16())], [*names, *[f.name for f in _BOUNDS]])

    return rows.mapInArrow(assign, StructType([*[rows.schema[c] for c in names], *_BOUNDS]))


def _moved_entries(rows: DataFrame, books: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Each entry at the floored mean of its parts (unused ones stay), and how many parts needed 0, 1, 2, ... bounds."""
    cuts = _cuts(sum(x.shape[1] for x in books), len(books))
    width = max(x.shape[1] for x in books)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(x), width), np.int64) for x in books]
        counts = [np.zeros(len(x), np.int64) for x in books]
        needs = np.zeros(len(books[0]) + 2, np.int64)
        for batch in batches:
            vectors, own = (_matrix(batch.column(c), batch.num_rows) for c in ("vector", "own"))
            for p, cut in enumerate(cuts):
                order = np.argsort(own[:, p], kind="stable")
                entries, first = np.unique(own[order, p], return_index=True)
                sums[p][entries, : cut.stop - cut.start] += np.add.reduceat(vectors[order, cut].astype(np.int64), first, 0)
                counts[p] += np.bincount(own[:, p], minlength=len(counts[p]))
            needs += np.bincount(_matrix(batch.column("needed"), batch.num_rows).ravel(), minlength=len(needs))
        for p, (s, c) in enumerate(zip([*sums, np.zeros((len(needs), width), np.int64)], [*counts, needs], strict=True)):
            some = np.flatnonzero(c)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), p), pa.int32()), pa.array(some, pa.int32()), pa.array(c[some]),
                                              _lists(s[some], pa.int64())], ["part", "entry", "parts", "sums"])

    totals = (rows.select("vector", "own", "needed").mapInArrow(summed, "part int, entry int, parts bigint, sums array<bigint>")
              .groupBy("part", "entry").agg(F.sum("parts").alias("parts"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)]))
    out, needs = [x.copy() for x in books], np.zeros(len(books[0]) + 2, np.int64)
    for part, entry, count, *sums in totals.collect():  # one row for each entry of the codebooks at most
        if part == len(books):
            needs[entry] = count
        else:
            out[part][entry] = [s // count for s in sums[: out[part].shape[1]]]
    return out, needs


class _Rounds:
    """Tables of the rounds in a folder of their own, of which only the newest is kept."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.path = spark, new_work_dir(spark, "vector-codes"), None

    def saved(self, rows: DataFrame) -> DataFrame:
        before, self.path = self.path, f"{self.folder}/{0 if self.path is None else int(self.path.rpartition('/')[2]) + 1}"
        rows.write.parquet(self.path)
        if before:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(before)
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.schema(rows.schema).parquet(self.path)


def usable(vector: str = "embedding") -> Column:
    """False for vectors that are null or empty or hold a null or non-finite component."""
    number = lambda x: F.coalesce(x.cast("double"), F.lit(float("nan")))
    return F.coalesce(F.forall(vector, lambda x: F.abs(number(x)) < float("inf")) & (F.size(vector) > 0), F.lit(False))


def compressed(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, bounds: int = 16) -> tuple[DataFrame, list[np.ndarray]]:
    """(vec_id, rest, codes, error) for each usable row of ``vectors`` (vec_id, embedding), and the codebooks.

    ``codes`` holds the index of each part's entry and ``error`` the squared distances summed
    over the parts, in steps of 1 / 1024.  ``rest`` is a struct of all other columns,
    whatever their names, or null without any.

    The codebooks start as the parts of the vectors with the smallest vec_ids (ties by the
    vector, null ids last).  Rows with a null, empty or non-finite vector are left out.
    Repeated rows count each.  A vector whose length is not that of the first, or with a
    component of 65,536 or more, takes no part and has null codes and a null error.  Fewer
    vectors than ``entries`` give smaller codebooks.
    """
    others = [F.col(f"`{c}`") for c in vectors.columns if c not in ("vec_id", "embedding")]
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    rows = vectors.where(usable()).select("vec_id", F.struct(*others).alias("rest") if others else F.lit(None).cast("int").alias("rest"),
                                          "embedding")
    small = F.forall("embedding", lambda x: F.abs(x.cast("double")) < TOO_LARGE / STEPS)
    first = rows.where(small).orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select(whole.alias("vector")).collect()
    dimension = len(first[0].vector) if first else 0
    fits = small & (F.size("embedding") == dimension)
    uncoded = ["vec_id", "rest", F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error")]
    if dimension < parts:
        return rows.select(*uncoded), []
    start = np.array([r.vector for r in first if len(r.vector) == dimension], np.int64)
    books = [start[:, cut] for cut in _cuts(dimension, parts)]
    b = min(bounds, len(start) - 1)
    tables = _Rounds(vectors.sparkSession)
    state, moved = rows.where(fits).select("vec_id", "rest", whole.cast("array<int>").alias("vector")), None
    for number in range(rounds):
        state = tables.saved(_assigned(state, books, moved, b))
        now, needs = _moved_entries(state, books)
        moved = [np.sqrt(_own_distance(x, y)) * (1 + 1e-12) for x, y in zip(now, books, strict=True)]
        books = now
        if number:
            enough = int(np.searchsorted(np.cumsum(needs[: b + 1]), COVERED * needs[: b + 1].sum()))
            b = max(min(b, 1), enough)
    final = _assigned(state, books, moved, b)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector, own = (_matrix(batch.column(c), batch.num_rows).astype(np.int64) for c in ("vector", "own"))
            error = sum(_own_distance(vector[:, cut], books[p][own[:, p]]) for p, cut in enumerate(_cuts(dimension, parts)))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("rest"), _lists(own, pa.int32()), pa.array(error, pa.int64())],
                                             ["vec_id", "rest", "codes", "error"])

    schema = StructType([rows.schema["vec_id"], rows.schema["rest"], StructField("codes", ArrayType(IntegerType())),
                         StructField("error", LongType())])
    coded = final.select("vec_id", "rest", "vector", "own").mapInArrow(measured, schema)
    return tables.saved(coded.unionByName(rows.where(~fits).select(*uncoded))), books


def restored(coded: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``coded`` (vec_id, codes) with the vectors that the codes stand for: the middle of each step of their entries."""

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("codes").to_pylist()
            vectors = [None if c is None else np.concatenate([(books[p][i] + 0.5) / STEPS for p, i in enumerate(c)]) for c in own]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(vectors, pa.list_(pa.float64()))], ["vec_id", "embedding"])

    return coded.select("vec_id", "codes").mapInArrow(looked_up, StructType([coded.schema["vec_id"], StructField("embedding", ArrayType(DoubleType()))]))


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in order of part, entry and place, as decimal text joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for every vector, its error, and the error summed over its label."""
    coded, books = compressed(read_table(spark, tables_dir, "embeddings"))
    rows = coded.select("vec_id", F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
                        "error", F.col("rest.label").alias("label"))
    sums = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
