"""Draws documents that resemble a target collection, by importance resampling on hashed n-grams.

Each document is a bag of runs of consecutive words.  The runs fall into buckets, and a
bucket's gain is the logarithm of how much likelier it is in the target than in the
corpus.  A document weighs the mean gain of its runs.  Adding Gumbel noise and taking the
highest scores draws without replacement in proportion to the weights' exponentials.

Within a batch equal runs are interned once, in an open-addressed table: an xxhash64 key
says where to look, the bytes decide whether two runs are equal, and each slot holds its
run's bucket and count.  Every occurrence keeps its slot, from which it gathers its gain.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.textbytes import LOWER, joined, sequence_hashes, slices
from quayside.session import ensure_checkpoint_dir
from quayside.sources.tables import read_table

#: Bytes of words in lower-cased texts: digits, a-z and all beyond ASCII.
_IS_WORD = np.ones(256, bool)
_IS_WORD[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False

#: Bytes of text whose runs share a table, so that its slots stay in the processor's cache.
SLICE_BYTES = 1 << 19

#: Gains and scores are whole thousandths.
SCALE = 1000


@dataclass(frozen=True)
class Runs:
    """All runs of words in a batch: bytes ``start`` to ``end`` of ``data``, and the text each stands in.

    The key of a word is the xxhash64 of its bytes, and that of a longer run is drawn from its words' keys.
    """

    data: np.ndarray
    key: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    words: np.ndarray  # of each text


def word_runs(column: pa.Array, longest: int) -> Runs:
    """Runs of 1 to ``longest`` words of each text, joined by one space. Null texts have none."""
    data, begins = joined(column)
    data = LOWER[data]
    word = _IS_WORD[data]
    closing = np.zeros(len(data), bool)  # the first other byte after each word; texts end with one
    closing[1:] = word[:-1] & ~word[1:]
    words = np.diff(np.searchsorted(np.flatnonzero(closing), begins))
    kept = np.where(word, data, np.uint8(0x20))[word | closing]
    ends = np.flatnonzero(kept == 0x20)
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)[: len(ends)]
    text = np.repeat(np.arange(len(words)), words)
    keys = np.fromiter(map(xxhash.xxh64_intdigest, kept.tobytes().split(b" ")[: len(ends)]), np.uint64, len(ends))
    spans = []
    for n in range(1, longest + 1):
        first = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :]) if n <= len(text) else np.zeros(0, np.int64)
        spans.append((sequence_hashes(keys, n)[first] if n > 1 else keys, starts[first], ends[first + n - 1], text[first]))
    return Runs(kept, *(np.concatenate(x) for x in zip(*spans, strict=True)), words)


def equal_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ``size`` bytes from each place of ``a`` equal those from ``b``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from every place on
    equal, left = np.ones(len(a), bool), np.arange(len(a))
    done = 0
    while len(left):
        rest = size[left] - done
        differ = eight[a[left] + done] ^ eight[b[left] + done]
        short = rest < 8
        differ[short] &= (np.uint64(1) << (8 * rest[short]).astype(np.uint64)) - np.uint64(1)
        equal[left[differ != 0]] = False
        left, done = left[(differ == 0) & (rest > 8)], done + 8
    return equal


class RunTable:
    """Open-addressed table of a batch's distinct runs, with a bucket and a count in each slot."""

    def __init__(self, runs: Runs, buckets: int):
        raw, size, keys = runs.data.tobytes(), runs.end - runs.start, runs.key
        room = 1 << (2 * len(size)).bit_length()
        owner = np.full(room, -1)
        #: The slot of each occurrence.
        self.slots = (keys & np.uint64(room - 1)).astype(np.int64)
        # All occurrences of a run walk the same slots at once, so one of them claims a slot for all.
        waiting = np.arange(len(size))
        while len(waiting):
            at = self.slots[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]
            held = owner[at]
            found = (keys[held] == keys[waiting]) & (size[held] == size[waiting])
            found[found] = equal_bytes(runs.data, runs.start[held[found]], runs.start[waiting[found]], size[waiting[found]])
            waiting = waiting[~found]
            self.slots[waiting] = (self.slots[waiting] + 1) & (room - 1)
        first = owner[owner >= 0]
        self.buckets = np.zeros(room, np.int64)
        self.buckets[owner >= 0] = [zlib.crc32(raw[a:b]) % buckets for a, b in zip(runs.start[first].tolist(), runs.end[first].tolist(), strict=True)]
        self.counts = np.bincount(self.slots, minlength=room)

    def bucket_counts(self, buckets: int) -> np.ndarray:
        return np.bincount(self.buckets, self.counts, buckets).astype(np.int64)


def bucket_totals(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """Runs in each bucket over the column ``text`` of all rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            total += RunTable(word_runs(batch.column("text"), longest), buckets).bucket_counts(buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "runs"])

    out = np.zeros(buckets, np.int64)
    summed = texts.select("text").mapInArrow(counted, "bucket bigint, runs bigint").groupBy("bucket").agg(F.sum("runs").alias("runs"))
    for row in summed.collect():  # one row for each bucket at most
        out[row.bucket] = row.runs
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target over its share in the corpus, each count raised by one."""
    n = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def gumbel_noise(seed: int, doc_id: str = "doc_id") -> Column:
    """Thousandths of a Gumbel variate that the seed and the id alone determine."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((h + 0.5) / float(1 << 32))))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000,
              longest: int = 2, seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``.

    Of the rows with ``least_words`` words, ``percent`` of a hundred are drawn: those with
    the highest scores, ties to the smaller doc_id.  They are ranked from 1; all others have
    no rank.  ``target`` needs a column ``text``; other columns of either are not read.  Null
    and empty texts weigh 0.  Repeated rows take part each, and a missing doc_id counts as
    the smallest.  An empty target lowers a bucket by what the corpus holds of it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_totals(docs, buckets, longest), bucket_totals(target, buckets, longest))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            runs = word_runs(batch.column("text"), longest)
            table = RunTable(runs, buckets)
            gathered = gains[table.buckets][table.slots]
            number = np.bincount(runs.text, minlength=batch.num_rows)
            total = np.bincount(runs.text, gathered, batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (runs.words, number, total // np.maximum(number, 1)))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    scored = (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weighed, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
              .select("doc_id", "n_features", "weight", (F.col("weight") + gumbel_noise(seed)).alias("score"),
                      (F.col("n_words") >= least_words).alias("fit")).checkpoint())
    # Scores are whole numbers of a bounded range, so this table stays small however many documents there are.
    per_score = scored.where("fit").groupBy("score").agg(F.count("*").alias("same"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = per_score.select("score", F.coalesce(F.sum("same").over(higher), F.lit(0)).alias("before"),
                              F.floor(F.sum("same").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    # The noise spreads even equal texts over many scores, so no score holds a large share of the rows.
    among = F.row_number().over(Window.partitionBy("score", "fit").orderBy(F.asc_nulls_first("doc_id")))
    place = F.col("before") + among
    return scored.join(F.broadcast(places), "score", "left").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("fit") & (place <= F.col("drawn")), place).alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts; all documents with their weights."""
    return resampled(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
