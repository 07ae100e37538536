"""Language identification with string kernels.

The kernel of two texts counts the byte n-grams of lengths 1 to 4 that stand in both, each
once however often it occurs, over the geometric mean of how many either text holds.  A
bounded number of labelled texts serve as landmarks (Nyström): every other text is
described by its kernels with them.  Kernel ridge regression on these, one language against
the rest, gives each language a score.

A kernel with a landmark is a sum over shared n-grams, so the regression's coefficients
fold into one weight for each n-gram and language.  A batch of texts is scored by the
product of its presence matrix with these weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quayside.llm.textbytes import LOWER, joined, slices
from quayside.operators.ranking import top_k_per_group
from quayside.sources.tables import read_table

LONGEST = 4
UNDETERMINED = "und"
#: An n-gram and its length take 33 bits, which leaves so many for the number of its text.
_TEXT = 33
#: Texts in one presence matrix, which has a column for each n-gram of the landmarks.
BLOCK_TEXTS = 128


@dataclass(frozen=True)
class LanguageModel:
    """Weight of each n-gram (sorted) for each language, and the constants."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray
    constants: np.ndarray


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def distinct_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, n-gram) of each n-gram of each text, once, in that order; A-Z count as a-z."""
    data, starts = joined(column)
    data = LOWER[data].astype(np.int64)
    left = np.repeat(starts[1:] - 1, np.diff(starts)) - np.arange(len(data))  # bytes up to the end of the text
    text = np.repeat(np.arange(len(column)), np.diff(starts)) << _TEXT
    gram, found = np.zeros(len(data), np.int64), []
    for n in range(1, LONGEST + 1):
        size = max(0, len(data) - n + 1)
        gram[:size] = (gram[:size] << 8) | data[len(data) - size :]
        found.append((text | gram | (1 << 8 * n))[left >= n])
    every = np.concatenate(found)
    every.sort()
    every = every[np.diff(every, prepend=-1) != 0]
    return every >> _TEXT, every & ((1 << _TEXT) - 1)


def presence_product(text: np.ndarray, gram: np.ndarray, texts: int, grams: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The texts' presence matrix over ``grams``, scaled by the root of how many n-grams a text holds, times ``columns``."""
    held = np.bincount(text, minlength=texts)
    place = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
    known = grams[place] == gram
    rows, place = text[known], place[known]
    out = np.zeros((texts, columns.shape[1]), np.float32)
    for low in range(0, texts, BLOCK_TEXTS):
        a, b = np.searchsorted(rows, [low, low + BLOCK_TEXTS])
        presence = np.zeros((min(BLOCK_TEXTS, texts - low), len(grams)), np.float32)
        presence[rows[a:b] - low, place[a:b]] = 1
        out[low : low + BLOCK_TEXTS] = presence @ columns
    return out / np.sqrt(np.maximum(held, 1))[:, None]


def _landmark_matrix(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(all n-grams, for each of them and each landmark whether it stands there, scaled)."""
    grams = np.unique(np.concatenate(sets))
    matrix = np.zeros((len(grams), len(sets)), np.float32)
    for k, own in enumerate(sets):
        matrix[np.searchsorted(grams, own), k] = 1 / np.sqrt(len(own))
    return grams, matrix


def fit_language_model(labelled: DataFrame, landmarks: int = 160, sample_texts: int = 1000, ridge: float = 0.01) -> LanguageModel | None:
    """Model from rows of (doc_id, text, lang); None if no row has both a language and a letter.

    The regression learns from the first ``sample_texts`` texts of each language by a hash,
    and the landmarks are the first of these, in turn from each language.  Both bounds keep
    what reaches the driver small: the n-grams of the landmarks, and one row of kernels for
    each text of the sample.  Texts are read whole.
    """
    # The sample is chosen by ids and hashes alone, so no text is shuffled.
    order = F.xxhash64("doc_id", "text")
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", order.alias("order"))
    drawn = top_k_per_group(usable.distinct(), ["lang"], [F.asc("order")], sample_texts).persist()
    leading = drawn.orderBy("rank", "lang").limit(landmarks)
    texts = lambda chosen: labelled.select("lang", "text", order.alias("order")).join(F.broadcast(chosen), ["lang", "order"]).select("lang", "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, gram = distinct_grams(batch.column("text"))
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([pa.array([gram[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)], pa.binary())], ["grams"])

    held = sorted({bytes(r.grams) for r in texts(leading).mapInArrow(sets, "grams binary").collect()})
    if not held:
        return None
    grams, matrix = _landmark_matrix([np.frombuffer(h, np.int64) for h in held])
    shared = labelled.sparkSession.sparkContext.broadcast((grams, matrix))  # n-grams of the landmarks

    def kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = presence_product(*distinct_grams(batch.column("text")), batch.num_rows, *shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows.tolist(), pa.list_(pa.float64()))], ["lang", "kernels"])

    sample = texts(drawn).mapInArrow(kernels, "lang string, kernels array<double>").toPandas()
    drawn.unpersist()
    languages = sorted(set(sample.lang))
    k = np.array(sample.kernels.tolist())
    own = np.array(sample.lang)[:, None] == np.array(languages)
    # Nyström: with the landmarks' own kernels M, k M^-1/2 are coordinates whose products come near the kernel.
    among = matrix.T @ matrix.astype(np.float64)
    values, vectors = np.linalg.eigh(among)
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    x = k @ root
    # Each language weighs the same, however many texts it has.
    weight = (1 / own.sum(0))[own.argmax(1)] / len(languages)
    mean, level = weight @ x, weight @ own
    inner = ((x - mean) * weight[:, None]).T
    coefficients = np.linalg.solve(inner @ (x - mean) + ridge * np.trace(inner @ (x - mean)) / x.shape[1] * np.eye(x.shape[1]), inner @ (own - level))
    return LanguageModel(tuple(languages), grams, (matrix @ (root @ coefficients)).astype(np.float32), level - mean @ coefficients)


def with_language(docs: DataFrame, model: LanguageModel | None, into: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` and two columns: the language of ``text`` and how well it fits, from 0 to 1.

    Null texts and those without a letter are undetermined (``und``) with a score of 0, and
    so are all texts without a model.  Of equal scores the first language by name wins.
    Columns already named ``into`` or ``score`` are replaced.
    """
    fields = [f for f in docs.schema.fields if f.name.lower() not in (into.lower(), score.lower())]
    names = [f.name for f in fields]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            best, fit = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            if m:
                scores = presence_product(*distinct_grams(texts), batch.num_rows, m.grams, m.weights) + m.constants
                some = np.fromiter(map(has_letter, texts.to_pylist()), bool, batch.num_rows)
                best[some] = np.array(m.languages, object)[scores.argmax(1)][some]
                fit[some] = scores.max(1).clip(0, 1)[some]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(best, pa.string()), pa.array(fit)],
                                             [*names, into, score])

    schema = StructType([*fields, StructField(into, StringType()), StructField(score, DoubleType())])
    return docs.select([F.col(f"`{n}`") for n in names]).mapInArrow(predicted, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model may learn from: crc32 of the id as text, modulo 4, is 2."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out quarter marked."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
