"""Removal of long passages that already stand earlier in the corpus.

A longest-previous-factor array says for each place of a text how long a match of what
follows begins at a smaller place.  Where it reaches ``length`` bytes, these bytes go; the
first copy stays.  The array comes from the suffixes in sorted order: the longest earlier
match of a suffix is the nearest one before or after it that begins at a smaller place.

The corpus is cut such that suffixes that agree on ``length`` bytes, a window, stay together:

1. Each window of ``length`` bytes has an anchor, its short substring with the
   smallest hash, which equal windows share.  Places whose anchor occurs once in the
   corpus can match nothing and are dropped.
2. What is left are regions, the neighbouring windows with one anchor.  They are dealt
   out by anchor, and each task builds the array for the suffixes of its regions.
3. The windows found to stand earlier are joined up and cut out of their texts.

Equal regions are reduced to the first one before they are sent, and regions of a
very common anchor are cut into single windows, which spread over the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.textbytes import joined, prefix_sums, slices, span_hashes
from quayside.operators.columns import free_names
from quayside.session import new_work_dir
from quayside.sources.tables import read_table

#: Bytes of an anchor.
ANCHOR = 24
#: Regions sorted together; an anchor with more has its regions cut into windows.
ARRAY_REGIONS = 20_000
#: At most so many anchors are cut, which bounds the list of them.
CUT_ANCHORS = 50_000
#: Parts over which the repeated rows of an anchor are spread.
SPREAD = 1024
#: Bytes of text cut at once.
CUT_BYTES = 8 << 20


def anchored_regions(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first window, last window) of each region, by place in ``data``, which ``joined`` made."""
    anchor = min(ANCHOR, length)
    count = len(data) - anchor + 1
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none, none
    at = np.arange(count)
    hashes = span_hashes(prefix_sums(data), at, at + anchor)
    # Hash above, place below: the least value of a window names its anchor, the leftmost of equals.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    wide, reach = length - anchor + 1, 1
    while reach * 2 <= wide:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < wide:
        least = np.minimum(least[: len(least) - (wide - reach)], least[wide - reach :])
    # A window must end before the line feed that closes its text.
    ends = np.repeat(starts[1:] - 1, np.diff(starts))[: len(least)]
    windows = np.flatnonzero(np.arange(len(least)) + length <= ends)
    if not len(windows):
        return none.view(np.uint64), none, none
    chosen = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(windows) != 1)]))
    return hashes[chosen[new]], windows[new], windows[np.concatenate([new[1:], [len(windows)]]) - 1]


def suffix_order(windows: np.ndarray, same: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes by their first bytes and then by place, bytes that each has in common with the one before it).

    ``windows`` is the matrix of each suffix's first bytes, which are all that counts here.
    ``same`` numbers them such that equal windows share a number, so each is sorted once.
    """
    width = windows.shape[1]
    _, one, same = np.unique(same, return_index=True, return_inverse=True)
    distinct = np.ascontiguousarray(windows[one])
    by_bytes = np.argsort(distinct.view(f"S{width}").ravel(), kind="stable")
    rank = np.empty(len(one), np.int64)
    rank[by_bytes] = np.arange(len(one))
    ordered = distinct[by_bytes]
    differ = ordered[1:] != ordered[:-1]
    steps = np.concatenate([[0], np.where(differ.any(1), differ.argmax(1), width)])
    order = np.lexsort((place, rank[same]))
    own = rank[same][order]
    return order, np.where(np.diff(own, prepend=-1) == 0, width, steps[own])


def longest_previous_factors(place: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For suffixes in suffix order, the length of the longest match that begins at a smaller place.

    ``common`` is what each has in common with the suffix before it.  The longest earlier
    match of a suffix is the nearest one in suffix order, on either side, whose place is
    smaller.
    """
    most = common.max(initial=0)
    out = np.full(len(place), most)
    # After a smaller place with the most in common there is nothing to search, and that place serves all others as well.
    left = np.flatnonzero((common < most) | (np.diff(place, prepend=len(place)) <= 0))
    lengths = [0] * len(left)
    # Suffixes that wait for a smaller place after them: (number, place, common with the one below, with the nearest smaller place before).
    waiting: list[tuple[int, int, int, int]] = []
    for k, (at, shared) in enumerate(zip([*place[left].tolist(), -1], [*common[left].tolist(), 0], strict=True)):
        while waiting and waiting[-1][1] > at:
            suffix, _, below, before = waiting.pop()
            lengths[suffix] = max(before, shared)
            shared = min(below, shared)
        before = shared if waiting else 0
        if waiting and waiting[-1][1] == at:  # rows that share a doc_id stand at one place
            before = min(shared, waiting[-1][3])
        waiting.append((k, at, shared, before))
    out[left] = lengths
    return out


def _repeats(table: pa.Table, length: int) -> pa.Table:
    """The byte ranges (doc_id, low, high) of a task's regions that stand earlier in one of them."""
    docs, lows = table.column("doc_id").to_numpy(), table.column("low").to_numpy()
    regions = table.column("region").to_pylist()
    data, starts = np.frombuffer(b"".join(regions), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in regions])])
    counts = np.diff(starts) - length + 1
    region = np.repeat(np.arange(len(regions)), counts)
    offset = np.arange(len(region)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[region] + offset
    # Only suffixes whose first bytes occur again can match that far, so only these are sorted.
    _, same, often = np.unique(span_hashes(prefix_sums(data), at, at + length), return_inverse=True, return_counts=True)
    some = np.flatnonzero(often[same] > 1)
    place = np.lexsort((lows[region[some]] + offset[some], docs[region[some]]))
    number = np.empty(len(some), np.int64)
    sorted_docs, sorted_at = docs[region[some]][place], (lows[region[some]] + offset[some])[place]
    number[place] = np.cumsum(np.concatenate([[0], (np.diff(sorted_docs) != 0) | (np.diff(sorted_at) != 0)])[: len(some)])
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    order, common = suffix_order(windows[at[some]], same[some], number)
    factors = np.zeros(len(some), np.int64)
    factors[order] = longest_previous_factors(number[order], common)
    found = some[factors >= length]
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(found) != 1) | (np.diff(region[found]) != 0)
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(found)]])[: len(first)] - 1
    low = lows[region[found[first]]] + offset[found[first]]
    return pa.table({"doc_id": docs[region[found[first]]], "low": low, "high": low + found[last] - found[first] + length})


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, low, high): ranges of UTF-8 bytes covered by strings of ``length`` bytes that also start earlier."""
    spark = docs.sparkSession

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, starts = joined(batch.column("text"))
            hashes, first, last = anchored_regions(data, starts, length)
            doc = np.searchsorted(starts, first, "right") - 1
            _, one, same, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            part = 1 + np.arange(len(hashes)) % SPREAD
            part[one] = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column("doc_id").take(pa.array(doc)), pa.array(first - starts[doc]),
                 pa.array((last - first).astype(np.int32)), pa.array(part.astype(np.int32)), pa.array(times[same] > 1)],
                ["anchor", "doc_id", "low", "more", "part", "shared"])

    rows = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        anchors, "anchor bigint, doc_id bigint, low bigint, more int, part int, shared boolean")
    shared = _shared(rows)
    places = shared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "low", "more")).alias("places"))

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "doc_id", "low", "high", "region"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in slices(batches, "text", 4 << 20):
            seen: dict[bytes, tuple] = {}
            out: list[tuple] = []
            for doc, text, found in sorted(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "places")), strict=True),
                                           key=lambda row: row[0]):
                text = text.encode()
                for p in sorted(found, key=lambda p: p["low"]):
                    low, high = p["low"], p["low"] + p["more"] + length
                    region = text[low:high]
                    # A region equal to an earlier one is known to go; only the first one is sent on.
                    known = seen.setdefault(region, (doc, low)) < (doc, low)
                    out.append((p["anchor"], doc, low, high, None if known else region))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [()] * 5, types, strict=True)], names)

    path = new_work_dir(spark, "shared-regions")
    (docs.select("doc_id", "text").join(places, "doc_id")
     .mapInArrow(regions, "anchor bigint, doc_id bigint, low bigint, high bigint, region binary")
     .where(F.col("region").isNull() | (F.octet_length("region") >= length)).write.option("compression", "zstd").parquet(path))
    held = spark.read.parquet(path)
    left = held.where("region is not null")
    total = left.count()
    limit = max(ARRAY_REGIONS, total // CUT_ANCHORS)
    common = left.groupBy("anchor").count().where(F.col("count") > limit).select("anchor", F.lit(True).alias("common"))
    one = lambda low, region: F.struct(low.alias("low"), region.alias("region"))
    cut = F.transform(F.sequence(F.lit(0), F.octet_length("region") - length),
                      lambda i: one(F.col("low") + i, F.substr("region", i + 1, F.lit(length))))
    dealt = (left.join(F.broadcast(common), "anchor", "left")
             .select("anchor", "doc_id", "common", F.explode(F.when(F.col("common"), cut).otherwise(
                 F.array(one(F.col("low"), F.col("region"))))).alias("part"))
             .select("doc_id", "part.low", "part.region", F.pmod(F.xxhash64("anchor", F.when(F.col("common"), F.col("part.region"))),
                                                                 F.lit(total // ARRAY_REGIONS + 1)).alias("array")))
    found = dealt.groupBy("array").applyInArrow(lambda table: _repeats(table, length), "doc_id bigint, low bigint, high bigint")
    return held.where("region is null").select("doc_id", "low", "high").union(found)


def _shared(rows: DataFrame) -> DataFrame:
    """The rows whose anchor occurs more than once.

    An anchor that a batch of texts holds several times is known to be shared.  Only the
    first of these rows (part 0) is counted with those of other batches, and the rest are
    spread, so a very common anchor does not fill one task.
    """
    times = F.count("*").over(Window.partitionBy("anchor", "part"))
    return rows.withColumn("times", times).where("shared or times > 1").drop("times", "part", "shared")


def kept_bytes(text: str | None, ranges: list[dict] | None) -> tuple[bytes, bytes, int]:
    """(the text's bytes, those outside of ``ranges``, how many separate ranges were cut)."""
    raw = (text or "").encode()
    kept, end, spans = [], 0, 0
    for low, high in sorted((r["low"], min(r["high"], len(raw))) for r in ranges or ()):
        if low > end or not spans:
            kept.append(raw[end:low])
            spans += 1
        end = max(end, high)
    return raw, b"".join([*kept, raw[end:]]), spans


def _with_ranges(docs: DataFrame, length: int, name: str) -> DataFrame:
    ranges = repeated_ranges(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias(name))
    return docs.join(ranges, "doc_id", "left").select(*docs.columns, name)


def passage_report(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row of ``docs`` (doc_id, text).

    Bytes go if a string of ``length`` bytes that covers them also starts earlier: in a
    text of smaller doc_id, or further ahead in the same.  ``n_spans`` counts the
    separate ranges cut out, and the digest is that of what is left.  Null texts
    are empty.  Rows sharing a doc_id stand at the same place, so they take nothing
    from each other; rows without doc_id stay whole.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CUT_BYTES):
            cut = [kept_bytes(t, r) for t, r in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(raw) for raw, _, _ in cut], pa.int64()),
                 pa.array([len(raw) - len(kept) for raw, kept, _ in cut], pa.int64()), pa.array([n for _, _, n in cut], pa.int64()),
                 pa.array([hashlib.sha256(kept).hexdigest() for _, kept, _ in cut])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_ranges(docs.select("doc_id", "text"), length, "ranges").mapInArrow(
        report, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def cut_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with the repeated passages (see ``passage_report``) cut out of ``text``; all rows and columns stay.

    A character of which a cut leaves only some bytes goes too.  ``n_chars``, where
    there is such a column, counts the new text.  A null text stays null.
    """
    [name] = free_names(docs, "ranges")
    fields = docs.schema.fieldNames()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CUT_BYTES):
            texts = [None if t is None else t if not r else kept_bytes(t, r)[1].decode("utf-8", "ignore")
                     for t, r in zip(batch.column("text").to_pylist(), batch.column(name).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if f == "text" else batch.column(f) for f in fields], fields)

    out = _with_ranges(docs, length, name).mapInArrow(cut, docs.schema)
    if "n_chars" in fields:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier in the corpus."""
    return passage_report(read_table(spark, tables_dir, "documents"))
