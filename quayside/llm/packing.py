"""Batches of texts of similar length under a token budget.

Texts longer than ``max_tokens`` are cut into pieces.  Dynamic programming over
the histogram of all piece lengths chooses the bucket boundaries that need the
least padding.  Inside a bucket every piece is padded to the boundary, and
batches take as many pieces as the token budget holds.  Large buckets are split
into shards by a hash, so that no task holds a whole bucket; each shard ends with
at most one batch that is not full.  Every piece carries its own tokens, so that
the batches can be trained on without the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from quayside.operators.columns import free_names
from quayside.sources.tables import read_table


@dataclass(frozen=True)
class Bucket:
    """Pieces of up to ``length`` tokens; ``pieces`` of them are dealt over ``shards``."""

    length: int
    pieces: int
    shards: int


def optimal_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` upper bounds, the largest length last, with the least total padding.

    ``lengths`` are distinct, ascending and positive.  ``best[j]`` is the least
    padding of the first j lengths with one bucket more in each round.
    """
    if not len(lengths):
        return []
    n = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    tokens = np.concatenate([[0], np.cumsum(lengths * counts)]).astype(float)
    size = len(lengths)
    best, froms = np.full(size + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, size)):
        now, came = np.full(size + 1, np.inf), np.zeros(size + 1, int)
        now[0] = 0
        for j in range(1, size + 1):
            cost = best[:j] + lengths[j - 1] * (n[j] - n[:j]) - (tokens[j] - tokens[:j])
            came[j] = int(np.argmin(cost))
            now[j] = cost[came[j]]
        froms.append(came)
        best = now
    out, j = [], size
    for came in reversed(froms):
        if j:
            out.append(int(lengths[j - 1]))
            j = came[j]
    return out[::-1]


def plan_buckets(pieces: DataFrame, length: str, buckets: int, token_budget: int, shard_pieces: int) -> list[Bucket]:
    """Buckets for the pieces; only one row per distinct length, bounded by ``max_tokens``, reaches the driver."""
    rows = pieces.where(F.col(length) > 0).groupBy(length).count().collect()
    lengths, counts = np.array(sorted((r[0], r[1]) for r in rows), np.int64).reshape(-1, 2).T
    out, low = [], 0
    for bound in optimal_boundaries(lengths, counts, buckets):
        held = int(counts[(lengths > low) & (lengths <= bound)].sum())
        full = max(1, token_budget // bound)
        out.append(Bucket(bound, held, -(-held // (-(-shard_pieces // full) * full))))
        low = bound
    return out


def pack(docs: DataFrame, tokens: Column | None = None, max_tokens: int = 8192, buckets: int = 16,
         token_budget: int = 131_072, shard_pieces: int = 20_000) -> DataFrame:
    """One row per piece of each row of ``docs`` (doc_id, text): its tokens and which batch it joins.

    Columns: doc_id, piece (from 0), start (first token of the piece), n_tokens, tokens,
    bucket_tokens (the length it is padded to), batch (text, unique) and place (from
    0 within the batch).  ``tokens`` gives a row's tokens as an array or as binary, by
    default the bytes of its text in UTF-8; the pieces of a row, in order, join back to
    them.  A batch never exceeds ``token_budget`` padded tokens, unless one piece alone
    does.  A row without tokens has one piece of 0 tokens without bucket or batch.
    Repeated rows are packed each.
    """
    if token_budget < 1 or max_tokens < 1:
        raise ValueError("max_tokens and token_budget must be positive")
    [key] = free_names(docs, "key")
    whole = F.col("text").cast("binary") if tokens is None else tokens
    kind = docs.select(whole.alias("tokens")).schema["tokens"].dataType
    if not isinstance(kind, (ArrayType, BinaryType)):
        raise TypeError(f"tokens must be an array or binary, not {kind.simpleString()}")
    length, part = (F.size, F.slice) if isinstance(kind, ArrayType) else (F.octet_length, F.substring)

    def cut(held: Column) -> Column:
        last = F.greatest(F.ceil(length(held) / max_tokens) - 1, F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            i.cast("long").alias("piece"), part(held, i * max_tokens + 1, F.lit(max_tokens)).alias("tokens")))

    # The array of one element binds the tokens to a name: each piece is cut from them without another copy of the whole.
    pieces = docs.select("doc_id", F.xxhash64("doc_id", "text").alias(key), F.explode(F.transform(F.array(whole), cut)[0]).alias("cut")).select(
        "doc_id", "cut.piece", (F.col("cut.piece") * max_tokens).alias("start"),
        F.greatest(length("cut.tokens"), F.lit(0)).cast("long").alias("n_tokens"), "cut.tokens", key)
    plan = plan_buckets(pieces, "n_tokens", buckets, token_budget, shard_pieces)

    def by_bucket(value) -> Column:
        out = F.when(F.col("n_tokens") <= 0, F.lit(None))
        for b in plan:
            out = out.when(F.col("n_tokens") <= b.length, F.lit(value(b)))
        return out.cast("long")

    dealt = pieces.select("*", by_bucket(lambda b: b.length).alias("bucket_tokens"),
                          F.pmod(F.xxhash64(key, "piece"), F.coalesce(by_bucket(lambda b: b.shards), F.lit(997))).alias("shard"))
    number = F.row_number().over(Window.partitionBy("bucket_tokens", "shard").orderBy("doc_id", "piece", key)) - 1
    full = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("bucket_tokens")))
    return dealt.withColumn("number", number).select(
        "doc_id", "piece", "start", "n_tokens", "tokens", "bucket_tokens",
        F.concat_ws("-", "bucket_tokens", "shard", F.floor(F.col("number") / full)).alias("batch"),
        (F.col("number") % full).cast("long").alias("place")).withColumn(
        "batch", F.when(F.col("bucket_tokens").isNotNull(), F.col("batch")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into batches by their length in bytes."""
    return pack(read_table(spark, tables_dir, "documents"))
