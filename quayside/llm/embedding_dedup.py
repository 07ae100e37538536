"""Near-duplicate vectors by cosine, found through randomly rotated binary codes.

Each vector is turned by several random rotations and kept as its signs, with one
correction factor for each rotation: the share of the vector that its signs explain.

- Vectors that agree on all bits of a band meet in a bucket.  There are enough bands that
  a pair at the threshold meets nowhere with a probability of at most ``miss`` (far less
  for closer pairs).
- In a bucket the codes alone estimate each inner product.  Turned back and divided by its
  factor, a code is an unbiased estimate of its vector; the product of two such estimates
  from different rotations is unbiased too.  Its confidence bound rules out most pairs.
- Only vectors that are left with an undecided partner are fetched.  Their cosines are
  computed exactly, in double precision, and alone decide.

Equal vectors are compared once.  The bits in a band grow with the number of
vectors, so a bucket keeps its size; a bucket that near copies fill is compared
in blocks by several tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.links import least_linked
from quayside.operators.graph import connected_components
from quayside.session import ensure_checkpoint_dir
from quayside.sources.tables import read_table

#: Standard deviations of the estimate's error that the confidence bound covers.
DEVIATIONS = 5.0
#: Signs kept of each vector, at least: the more, the closer the estimates.
CODE_BITS = 512
#: At most so many buckets are split into blocks, which bounds the list of them.
SPLIT_BUCKETS = 50_000


def rotation(dimension: int, number: int) -> np.ndarray:
    """The same random orthogonal matrix for the same arguments."""
    return np.linalg.qr(np.random.default_rng([dimension, number]).standard_normal((dimension, dimension)))[0]


def banding(vectors: int, threshold: float, miss: float, bucket_vectors: int) -> tuple[int, int]:
    """(bits in a band, bands) for so many vectors."""
    bits = max(0, math.ceil(math.log2(max(1, vectors) / bucket_vectors)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, 1 if not bits else math.ceil(math.log(miss) / math.log1p(-agree))


def rotations(dimension: int, bits: int, bands: int) -> np.ndarray:
    """An even number of rotations, stacked, that give enough signs for all bands and for the estimates."""
    count = -(-max(CODE_BITS, bits * bands) // dimension)
    return np.stack([rotation(dimension, r) for r in range(count + count % 2)])


def encoded(unit: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(signs, correction factors) of unit vectors: packed bits, and one factor for each rotation."""
    turned = np.einsum("rij,nj->nri", turns, unit, optimize=True)
    return np.packbits((turned > 0).reshape(len(unit), -1), axis=1), (np.abs(turned).sum(2) / math.sqrt(unit.shape[1])).astype(np.float32)


def band_keys(codes: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """One key per vector and band: the next ``bits`` signs of the code."""
    signs = np.unpackbits(codes, axis=1, count=bits * bands).reshape(len(codes), bands, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def undecided_pairs(codes: np.ndarray, factors: np.ndarray, turns: np.ndarray, threshold: float, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (of the vectors ``low`` to ``high`` with all) whose inner product may reach the threshold, as far as the codes tell."""
    count, dimension = len(turns), turns.shape[1]
    signs = np.unpackbits(codes, axis=1, count=count * dimension).astype(np.float32).reshape(len(codes), count, dimension) * 2 - 1
    signs /= factors[:, :, None] * math.sqrt(dimension)
    half = count // 2
    one, two = (signs[:, part].reshape(len(codes), -1) @ turns[part].reshape(-1, dimension).astype(np.float32) / half
                for part in (slice(0, half), slice(half, count)))
    estimate = (one[low:high] @ two.T + two[low:high] @ one.T) / 2
    # What a code does not explain of its vector points anywhere; this is its squared length, averaged over the rotations.
    noise = float((1 / factors.min(0) ** 2 - 1).max()) / half
    error = math.sqrt((noise * (1 - threshold**2) + noise**2 / 2) / max(1, dimension - 1))
    return np.nonzero(estimate >= threshold - DEVIATIONS * error)


def _undecided(table: pa.Table, threshold: float, turns: np.ndarray, bits: int, bands: int) -> pa.Table:
    """The vectors of a block with a partner that the codes do not rule out."""
    size = table.num_rows
    ids, side = table.column("vec_id").to_numpy(), table.column("side").to_numpy()
    band, cross = table.column("band")[0].as_py(), bool(table.column("cross")[0].as_py())
    codes = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(size, -1)
    factors = np.frombuffer(b"".join(table.column("factors").to_pylist()), np.float32).reshape(size, -1)
    keys, open_ = band_keys(codes, bits, bands), np.zeros(size, bool)
    for low in range(0, size, 1024):
        a, b = undecided_pairs(codes, factors, turns, threshold, low, low + 1024)
        a += low
        fits = (ids[a] < ids[b]) & ((side[a] != side[b]) if cross else True)
        a, b = a[fits], b[fits]
        for part in range(0, len(a), 100_000):
            i, j = a[part : part + 100_000], b[part : part + 100_000]
            first = ~(keys[i, :band] == keys[j, :band]).any(1)  # a pair that meets in several buckets counts in the first
            open_[i[first]] = open_[j[first]] = True
    return table.select(["band", "key", "low", "high", "vec_id", "copies", "side", "cross"]).filter(pa.array(open_))


def _linked(table: pa.Table, threshold: float, turns: np.ndarray, bits: int, bands: int) -> pa.Table:
    """Links among the fetched vectors of a block: (vec_id, links, other), counts by copies and edges that keep sets together."""
    size = table.num_rows
    ids, copies, side = (table.column(c).to_numpy() for c in ("vec_id", "copies", "side"))
    band, cross = table.column("band")[0].as_py(), bool(table.column("cross")[0].as_py())
    unit = _units(table.column("embedding").combine_chunks(), turns.shape[1])
    keys = band_keys(encoded(unit, turns)[0], bits, bands)
    links, firsts, seconds = np.zeros(size, np.int64), [], []
    for low in range(0, size, 512):
        a, b = np.nonzero(unit[low : low + 512] @ unit.T >= threshold - 1e-9)
        a += low
        fits = (ids[a] < ids[b]) & ((side[a] != side[b]) if cross else True)
        a, b = a[fits], b[fits]
        for part in range(0, len(a), 100_000):
            i, j = a[part : part + 100_000], b[part : part + 100_000]
            near = (np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold) & ~(keys[i, :band] == keys[j, :band]).any(1)
            i, j = i[near], j[near]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            firsts.append(i)
            seconds.append(j)
    i, j = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (firsts, seconds))
    least = least_linked(i, j, size)
    kept = links > 0
    return pa.table({"vec_id": ids[kept], "links": links[kept], "other": ids[least[kept]]})


def _units(column: pa.Array, dimension: int) -> np.ndarray:
    raw = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, threshold: float = 0.9, miss: float = 1e-4, bucket_vectors: int = 512) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vec_id of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine is at least ``threshold``.  Null, empty
    and zero vectors and those with a null or non-finite component link with
    nothing, and neither do vectors of different length.  Rows under one vec_id
    count as one vector, the smallest.  Rows without vec_id give one row that is
    linked with nothing.  Other columns are not read.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    single = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).checkpoint()
    number = lambda x: F.coalesce(x.cast("double"), F.lit(float("nan")))
    usable = single.where(F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: F.abs(number(x)) < float("inf"))
                          & F.exists("embedding", lambda x: number(x) != 0))
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    found = []
    for dimension, count in distinct.groupBy(F.size("embedding")).count().collect():  # one row for each length of vector
        found.append(_links(distinct.where(F.size("embedding") == dimension), dimension, count, threshold, miss, bucket_vectors))
    none = vectors.sparkSession.createDataFrame([], "vec_id bigint, links bigint, other bigint")
    links = none
    for one in found:
        links = links.unionByName(one)
    links = links.checkpoint()
    sums = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    judged = (distinct.join(sums, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    out = usable.join(judged, "embedding").select("vec_id", "n_links", "component_id")
    return single.select("vec_id").join(out, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def _links(vectors: DataFrame, dimension: int, count: int, threshold: float, miss: float, bucket_vectors: int) -> DataFrame:
    """Links between distinct vectors of one length, see ``_linked``."""
    bits, bands = banding(count, threshold, miss, bucket_vectors)
    turns = rotations(dimension, bits, bands)

    def coded(batches):
        for batch in batches:
            codes, factors = encoded(_units(batch.column("embedding"), dimension), turns)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("copies"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array([f.tobytes() for f in factors], pa.binary()), pa.array(band_keys(codes, bits, bands).tolist(), pa.list_(pa.int64()))],
                ["vec_id", "copies", "code", "factors", "keys"])

    rows = vectors.select("vec_id", "copies", "embedding").mapInArrow(
        coded, "vec_id bigint, copies bigint, code binary, factors binary, keys array<bigint>").select(
        "vec_id", "copies", "code", "factors", F.posexplode("keys").alias("band", "key"))
    limit = max(8 * bucket_vectors, count * bands // SPLIT_BUCKETS)
    full = rows.groupBy("band", "key").count().where(F.col("count") > limit).select(
        "band", "key", F.ceil(F.col("count") / limit).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"), F.col("other")
    split = rows.join(F.broadcast(full), ["band", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).select(
        "*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "band", "key", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"), "vec_id", "copies", "code",
        "factors", (F.col("own") > other).cast("int").alias("side"), (F.col("own") != other).alias("cross"))
    block = ["band", "key", "low", "high"]
    left = split.groupBy(*block).applyInArrow(
        lambda table: _undecided(table, threshold, turns, bits, bands),
        "band int, key bigint, low int, high int, vec_id bigint, copies bigint, side int, cross boolean")
    return left.join(vectors.select("vec_id", "embedding"), "vec_id").groupBy(*block).applyInArrow(
        lambda table: _linked(table, threshold, turns, bits, bands), "vec_id bigint, links bigint, other bigint")


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
