"""Quality scores from compression with dictionaries of good and bad text.

Two zstandard dictionaries are built from labelled texts of either quality.  A
text that shrinks more with the dictionary of good texts is likelier good.
The difference of both sizes, divided by the size without a dictionary, and
the share to which the text shrinks at all go through a logistic curve fitted
on other labelled texts, which makes them a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quayside.operators.columns import free_names
from quayside.sources.tables import read_table

LEVEL = 1

#: Dictionaries merged at once, and the steps from 0 to 1 in which measures of texts are counted.
MERGED, CELLS = 64, 500


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the curve: (mean, scale, weight) of each measure, then the constant."""

    good: bytes
    bad: bytes
    means: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]


class _Sizes:
    def __init__(self, good: bytes, bad: bytes):
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.with_dictionary = []
        for content in (good, bad):
            held = zstandard.ZstdCompressionDict(content)
            held.precompute_compress(level=LEVEL)
            self.with_dictionary.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=held))

    def measures(self, text: bytes) -> tuple[float, float, float]:
        """Size difference over plain size, plain size over length, and its square."""
        plain = len(self.plain.compress(text))
        good, bad = (len(c.compress(text)) for c in self.with_dictionary)
        shrunk = min(1.0, plain / max(1, len(text)))
        return (bad - good) / plain, shrunk, shrunk * shrunk


def _fitted(x: np.ndarray, y: np.ndarray, counts: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a logistic curve by Newton's method, all but the last (constant) drawn towards 0.

    Each row of ``x`` counts as ``counts`` rows.
    """
    x = np.column_stack([x, np.ones(len(x))])
    w, pull = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + pull, x.T @ (counts * (y - p)) - pull @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def dictionary(texts: list[bytes], size: int) -> bytes:
    """The texts themselves if ``size`` bytes hold them, else a dictionary of that size trained on all of them."""
    whole = b"\n".join(texts)
    if len(whole) <= size:
        return whole
    step = max(8, size // 16)  # long texts are cut, since the training needs several samples
    samples = [t[i : i + step] for t in texts for i in range(0, len(t), step)]
    return zstandard.train_dictionary(size, samples, d=8, steps=4, split_point=1.0, level=LEVEL).as_bytes()


def _dictionaries(texts: DataFrame, groups: dict[int, int], size: int) -> dict[int, bytes]:
    """A dictionary of each ``quality`` from all rows of ``texts`` (quality, order, raw), split into so many groups.

    Each group gives a dictionary of its own.  These are merged, up to ``MERGED`` at a time, until the driver can merge the rest.
    """
    def trained(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("order", "ascending"), ("raw", "ascending")])
        return pa.table({"quality": rows["quality"][:1], "order": rows["order"][:1], "part": rows["part"][:1],
                         "raw": pa.array([dictionary(rows["raw"].to_pylist(), size)], pa.binary())})

    number = F.when(F.col("quality") == 1, groups[1]).otherwise(groups[0])
    parts, most = texts.withColumn("part", F.pmod(F.xxhash64("order"), number)), max(groups.values())
    while True:
        parts = parts.select("quality", "order", "part", "raw").groupBy("quality", "part").applyInArrow(
            trained, "quality int, order bigint, part bigint, raw binary")
        if most <= MERGED:
            break
        most = -(-most // MERGED)
        parts = parts.withColumn("part", F.col("part") % most)
    found = sorted(parts.collect(), key=lambda r: r.part)  # sorted by Spark, all groups would be trained twice
    return {label: dictionary([bytes(r.raw) for r in found if r.quality == label], size) for label in (0, 1)}


def _text_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def fit_quality_model(labelled: DataFrame, sample_texts: int = 8192, sample_bytes: int = 16 << 20,
                      dictionary_bytes: int = 112_640) -> QualityModel | None:
    """Model from all rows of (doc_id, text, quality 0 or 1); None unless both labels have two texts.

    Half of each label's texts build its dictionary, in groups of about ``sample_texts`` texts or
    ``sample_bytes`` bytes whose dictionaries are merged.  The other half fits the curve: their measures are
    counted in small cells, so the fit sees every text and the driver a table of bounded size.  A column
    ``stands_for`` says how many texts a row stands for, if not one; ``text_hash`` and ``text_bytes`` are
    taken from ``labelled_texts`` where they are there.
    """
    given = lambda name, otherwise: F.col(name) if name in labelled.columns else otherwise
    rows = labelled.where(F.col("quality").isin(0, 1) & (F.length("text") > 0)).select(
        F.col("quality").cast("int").alias("quality"), F.encode("text", "UTF-8").alias("raw"),
        given("text_hash", _text_hash()).alias("order"), given("text_bytes", F.octet_length("text")).alias("size"),
        given("stands_for", F.lit(1.0)).cast("double").alias("stands_for"))
    of = {r.quality: r for r in rows.groupBy("quality").agg(
        F.count("*").alias("texts"), F.sum("size").alias("size"), F.min("order").alias("least"), F.max("order").alias("most"),
        F.percentile_approx("order", 0.5).alias("middle")).collect()}
    if len(of) < 2 or any(r.least == r.most for r in of.values()):
        return None
    # Hashes are spread evenly around 0; of few texts, the middle one makes sure that either half has some.
    middle = {label: 0 if r.texts > 1000 else min(r.middle, r.most - 1) for label, r in of.items()}
    builds = F.col("order") <= F.when(F.col("quality") == 1, middle[1]).otherwise(middle[0])
    groups = {label: int(max(1, r.texts / 2 / sample_texts, min(r.texts / 2, r.size / 2 / sample_bytes))) for label, r in of.items()}
    content = _dictionaries(rows.where(builds).select("quality", "order", "raw"), groups, dictionary_bytes)

    held = labelled.sparkSession.sparkContext.broadcast(content)  # of bounded size

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _Sizes(held.value[1], held.value[0])
        for batch in batches:
            found = np.array([sizes.measures(t.as_py())[:2] for t in batch.column("raw")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("quality"), batch.column("stands_for"), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                             ["quality", "stands_for", "gain", "shrunk"])

    cells = (rows.where(~builds).select("quality", "stands_for", "raw")
             .mapInArrow(measured, "quality int, stands_for double, gain double, shrunk double")
             .groupBy("quality", F.floor(F.col("gain") * CELLS).alias("a"), F.floor(F.col("shrunk") * CELLS).alias("b"))
             .agg(F.count("*").alias("texts"), F.sum("stands_for").alias("weight"), F.avg("gain").alias("gain"), F.avg("shrunk").alias("shrunk"))
             .orderBy("quality", "a", "b").toPandas())
    x = np.column_stack([cells.gain, cells.shrunk, cells.shrunk**2])
    y, counts = cells.quality.to_numpy(float), cells.weight.to_numpy(float)
    counts = counts * (cells.texts.sum() / counts.sum())
    means = np.average(x, 0, counts)
    scales = np.sqrt(np.average((x - means) ** 2, 0, counts)) + 1e-9
    return QualityModel(content[1], content[0], tuple(means), tuple(scales), tuple(_fitted((x - means) / scales, y, counts)))


def with_score(docs: DataFrame, model: QualityModel | None, into: str = "score") -> DataFrame:
    """``docs`` and the column ``into``: the chance, from 0 to 1, that ``text`` is good.

    Null and empty texts score 0, since they hold nothing of use.  Without a model
    all others score 0.5.  An earlier column named ``into`` is replaced.
    """
    fields = [f for f in docs.schema.fields if f.name.lower() != into.lower()]
    names = [f.name for f in fields]
    held = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of bounded size

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = held.value
        sizes = _Sizes(m.good, m.bad) if m else None
        for batch in batches:
            texts = [t.encode() if t else b"" for t in batch.column("text").to_pylist()]
            scores = np.full(len(texts), 0.5)
            filled = np.array([len(t) > 0 for t in texts], bool)
            if m and filled.any():
                x = (np.array([sizes.measures(t) for t in texts if t]) - m.means) / m.scales
                scores[filled] = 1 / (1 + np.exp(-np.clip(x @ np.array(m.weights[:-1]) + m.weights[-1], -30, 30)))
            scores[~filled] = 0.0
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(scores)], [*names, into])

    return docs.select([F.col(f"`{n}`") for n in names]).mapInArrow(scored, StructType([*fields, StructField(into, DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that no model may learn from: crc32 of the id as text, modulo 3, is 1."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int | None = None) -> DataFrame:
    """(doc_id, text, quality, stands_for, text_hash, text_bytes) of all documents that a model may learn from.

    Labels that disagree are left out.  Hash and size are taken before texts meet their labels, so
    whoever needs only these moves no text.
    With ``most``, only so many documents of each label are drawn, by a hash of doc_id.
    Each stands for ``stands_for`` documents of its label.
    """
    agreed = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most and doc_id is not null").drop("most").where(~held_out()))
    if most is None:
        drawn = agreed.withColumn("stands_for", F.lit(1.0))
    else:
        good, bad = (agreed.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for q in (1, 0))
        shares = agreed.groupBy("quality").agg((F.count("*") / F.least(F.count("*"), F.lit(most))).alias("stands_for"))
        drawn = good.union(bad).join(F.broadcast(shares), "quality")
    texts = docs.select("doc_id", "text", _text_hash().alias("text_hash"), F.octet_length("text").alias("text_bytes"))
    # Ids take many times the memory of their compressed files, by which Spark would choose to broadcast them.
    return texts.join(drawn.hint("merge"), "doc_id").select("doc_id", "text", "quality", "stands_for", "text_hash", "text_bytes")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and prediction of every document, with the held-out third marked."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality_model(labelled_texts(docs, read_table(spark, tables_dir, "labels")))
    return with_score(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "score",
                                          (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labelled: DataFrame, most_lost: float = 0.01) -> DataFrame:
    """``docs`` without the texts that are likely bad; columns unchanged.

    ``labelled`` (doc_id, text, quality) teaches the model.  It should hold bad texts that
    earlier steps have taken out of ``docs``; without texts of both labels all stay.
    A quarter of it is kept out of the model and sets the threshold: the highest score
    that less than the share ``most_lost`` of its good texts stay under.  Rows that share
    a doc_id stay or go by their own text.
    """
    kept_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_quality_model(labelled.where(~kept_out))
    if model is None:
        return docs
    good = with_score(labelled.where(kept_out & (F.col("quality") == 1) & (F.length("text") > 0)).select("text"), model)
    # In steps of a millionth, so that no task holds more than a million different scores.
    good = good.select((F.floor(F.col("score") * 1_000_000) / 1_000_000).alias("score"))
    least_score = good.agg(F.expr(f"percentile_disc({most_lost}) within group (order by score)")).first()[0]
    if least_score is None:
        return docs
    [name] = free_names(docs, "score")
    return with_score(docs, model, into=name).where(F.col(name) >= least_score).drop(name)
