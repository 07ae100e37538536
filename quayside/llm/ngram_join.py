"""Groups of texts whose sets of word n-grams are alike, by Jaccard similarity.

Similar texts are put into small groups, and a matrix of tokens by groups
stores which n-grams any text of a group holds.  How many of a text's n-grams a
group holds bounds its overlap with every member, so only groups where the bound
reaches the needed overlap are opened and compared text by text.

The matrix needs few of the n-grams.  In any fixed order of all n-grams, two sets
of the needed overlap share ``SHARED`` n-grams among the first n - needed + SHARED
of each.  The order puts n-grams that many texts hold last, so a passage shared by
many otherwise different texts opens no groups.

Equal sets are compared once.  Every group and every block of texts compared
with it have a bounded size, however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.links import least_linked
from quayside.llm.textbytes import LOWER, SPACED_WORD, joined, mixed, prefix_sums, sequence_hashes, slices, span_hashes, word_spans
from quayside.operators.graph import connected_components
from quayside.session import new_work_dir
from quayside.sources.tables import read_table

#: N-grams that the leading parts of two similar sets must share.
SHARED = 16
#: N-grams in more than this share of the texts come last in the order.
COMMON_SHARE = 0.001
#: N-grams counted at once within a task.
COUNTED = 4_000_000
GROUP_TEXTS, BLOCK_TEXTS = 1024, 4096


def ngram_sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    """Hashes of the distinct n-grams of each text, ascending; a shorter text is one n-gram, one without words none."""
    data, starts = joined(batch.column("text"))
    data = LOWER[data]
    begins, ends = word_spans(data, SPACED_WORD)
    hashes = span_hashes(prefix_sums(data), begins, ends)
    grams = sequence_hashes(hashes, words)
    at = np.searchsorted(begins, starts)
    return [np.unique(grams[a : b - words + 1]) if b - a >= words else sequence_hashes(hashes[a:b], b - a) if b > a
            else grams[:0] for a, b in zip(at, at[1:], strict=False)]


def common_ngrams(docs: DataFrame, words: int) -> np.ndarray:
    """N-grams in about ``COMMON_SHARE`` of the texts or more, ascending.

    Each part of the corpus reports those that reach the share in it.  Where an n-gram is
    rarer it goes unreported, so one near the share may be missing; results do not
    depend on which n-grams are listed.  The list has at most the
    mean number of n-grams in a text, divided by the share.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report():
            grams, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(2, COMMON_SHARE * len(held))
            return pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(counts[often])], ["gram", "texts"])

        held, size = [], 0
        for batch in slices(batches, "text"):
            for grams in ngram_sets(batch, words):
                held.append(grams)
                size += len(grams)
            if size > COUNTED:
                yield report()
                held, size = [], 0
        if held:
            yield report()

    least = max(2, int(COMMON_SHARE * docs.count()))
    found = (docs.select("text").mapInArrow(counted, "gram bigint, texts bigint")
             .groupBy("gram").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least).select("gram").toArrow().column(0).to_numpy())
    return np.sort(found.view(np.uint64))


def leading_ngrams(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n, low, high, need, begin, grams) per text.

    n is the set's size, low and high are a hash of it, begin is its smallest
    n-gram by hash, and grams are those that the matrix needs.
    """
    held = docs.sparkSession.sparkContext.broadcast(common_ngrams(docs, words))

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = held.value
        for batch in slices(batches, "text"):
            sets = ngram_sets(batch, words)
            sizes = np.array([len(s) for s in sets])
            needed = -(-percent * sizes // 100)
            grams = []
            for one, need in zip(sets, needed, strict=True):
                if len(common):
                    place = np.minimum(np.searchsorted(common, one), len(common) - 1)
                    often = common[place] == one
                    one = np.concatenate([one[~often], one[often]])
                grams.append(one[: len(one) - need + min(SHARED, need)].view(np.int64))
            low, high = (np.array([f(s) for s in sets], np.uint64).view(np.int64)
                         for f in (lambda s: s.sum(dtype=np.uint64), lambda s: mixed(s + np.uint64(1)).sum(dtype=np.uint64)))
            least = np.array([s[0] if len(s) else 0 for s in sets], np.uint64).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum([len(g) for g in grams])]).astype(np.int32)
            flat = np.concatenate(grams) if grams else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(low), pa.array(high), pa.array(np.minimum(SHARED, needed)), pa.array(least),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["doc_id", "n", "low", "high", "need", "begin", "grams"])

    return docs.select("doc_id", "text").mapInArrow(
        leading, "doc_id bigint, n bigint, low bigint, high bigint, need bigint, begin bigint, grams array<bigint>")


def group_overlaps(texts: DataFrame, percent: int) -> DataFrame:
    """(doc_id, own, group) for each text and each group to open for it, from (doc_id, n, need, grams, own).

    A text looks at its own group and at those after it, so two groups meet once.
    """
    rows = texts.select("doc_id", "n", "need", "own", F.explode("grams").alias("gram"))
    path = new_work_dir(texts.sparkSession, "shared-ngrams")
    shared = rows.withColumn("texts", F.count("*").over(Window.partitionBy("gram"))).where("texts > 1").drop("texts")
    shared.write.parquet(path)
    shared = texts.sparkSession.read.parquet(path)
    matrix = shared.groupBy("gram", F.col("own").alias("group")).agg(
        F.min("need").alias("least_need"), F.min("n").alias("least"), F.max("n").alias("most"),
        (F.min("doc_id") < F.max("doc_id")).alias("several"))
    met = shared.join(matrix, "gram").where(
        ((F.col("group") > F.col("own")) | (F.col("group") == F.col("own")) & F.col("several"))
        & (100 * F.col("most") >= percent * F.col("n")) & (100 * F.col("n") >= percent * F.col("least")))
    return (met.groupBy("doc_id", "own", "group").agg(F.count("*").alias("held"), F.min(F.least("need", "least_need")).alias("need"))
            .where("held >= need").select("doc_id", "own", "group"))


def _opened(table: pa.Table, percent: int) -> pa.Table:
    """Links between a group's members and the texts that opened it, as edges (a, b)."""
    ids, member = table.column("doc_id").to_numpy(), table.column("member").to_numpy(zero_copy_only=False)
    sets = [np.frombuffer(s, np.uint64) for s in table.column("grams").to_pylist()]
    inside = np.flatnonzero(member)
    if not len(inside) or len(ids) < 2:
        return pa.table({"a": ids[:0], "b": ids[:0]})
    grams = np.concatenate([sets[m] for m in inside])
    order = np.argsort(grams, kind="stable")
    holder = np.repeat(np.arange(len(inside)), [len(sets[m]) for m in inside])[order]
    grams, sizes = grams[order], np.array([len(sets[m]) for m in inside])
    left, right = [], []
    for q, one in enumerate(sets):
        low, high = np.searchsorted(grams, one), np.searchsorted(grams, one, "right")
        count = high - low
        at = np.repeat(high - np.cumsum(count), count) + np.arange(count.sum())
        both = np.bincount(holder[at], minlength=len(inside))
        near = inside[100 * both >= percent * (sizes + len(one) - both)]
        near = near[ids[near] != ids[q]]
        left.append(np.full(len(near), q))
        right.append(near)
    least = least_linked(np.concatenate(left), np.concatenate(right), len(ids))
    kept = least != np.arange(len(ids))
    return pa.table({"a": ids[kept], "b": ids[least[kept]]})


def linked_texts(docs: DataFrame, opened: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) between similar texts.  ``opened``: see ``group_overlaps``; ``groups``: (doc_id, own)."""
    spark = docs.sparkSession
    wanted = opened.select("doc_id").union(groups.join(opened.select(F.col("group").alias("own")).distinct(), "own").select("doc_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.tobytes() for s in ngram_sets(batch, words)], pa.binary())],
                                             ["doc_id", "grams"])

    path = new_work_dir(spark, "ngram-sets")
    docs.join(wanted.distinct(), "doc_id", "left_semi").mapInArrow(sets, "doc_id bigint, grams binary").write.parquet(path)
    held = spark.read.parquet(path)
    blocks = opened.where("own <> group").groupBy("group").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    members = (groups.withColumnRenamed("own", "group").join(opened.select("group").distinct(), "group").join(blocks, "group", "left")
               .select("doc_id", "group", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("block"),
                       F.lit(True).alias("member")))
    askers = opened.where("own <> group").join(blocks, "group").select(
        "doc_id", "group", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"), F.lit(False).alias("member"))
    return (members.union(askers).join(held, "doc_id").groupBy("group", "block")
            .applyInArrow(lambda table: _opened(table, percent), "a bigint, b bigint"))


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every doc_id of ``docs`` (doc_id, text).

    Two texts are linked if ``100 * |intersection| >= percent * |union|`` holds for
    their sets of ``words``-word n-grams, A-Z in lower case and words split at white
    space.  ``component_id`` is the smallest doc_id reached over links.  A text with
    fewer words is one n-gram; one that is null or without words links with nothing.
    Of rows that share a doc_id, the one with the smallest text counts; rows without
    doc_id are one text linked with nothing.  Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    path = new_work_dir(spark, "leading-ngrams")
    leading_ngrams(docs, words, percent).write.parquet(path)
    texts = spark.read.parquet(path)
    filled = texts.where("n > 0 and doc_id is not null")
    same = filled.groupBy("n", "low", "high").agg(F.min("doc_id").alias("first"))
    classes = filled.select("doc_id", "n", "low", "high").join(same, ["n", "low", "high"]).select("doc_id", "first")
    one_each = filled.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    # Similar sets mostly have the same smallest n-gram; large groups are cut up by a hash.
    shards = one_each.groupBy("begin").agg(F.ceil(F.count("*") / GROUP_TEXTS).alias("shards"))
    grouped = one_each.join(shards, "begin").withColumn(
        "own", F.xxhash64("begin", F.pmod(F.xxhash64("doc_id"), "shards"))).select("doc_id", "n", "need", "grams", "own")
    overlaps = new_work_dir(spark, "opened-groups")
    group_overlaps(grouped, percent).write.parquet(overlaps)
    edges = linked_texts(docs, spark.read.parquet(overlaps), grouped.select("doc_id", "own"), words, percent)
    groups = connected_components(edges.union(classes.select("doc_id", "first")))
    sizes = texts.groupBy("doc_id").agg(F.min("n").alias("n_shingles"))
    return sizes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_text_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the texts that are linked, over any steps, to one with a smaller doc_id; columns unchanged."""
    groups = similar_texts(docs, words, percent)
    dropped = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def ngram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents that share 85 % of their 4-word n-grams."""
    return similar_texts(read_table(spark, tables_dir, "documents"), words=4, percent=85)
