"""Vector codes, language identification and target resampling against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import language_kernel, target_resampling, vector_codes

# All texts and vectors are made up for the tests.
draw = random.Random(5)


# ------------------------------------------------------------------- vector codes

def plain_codebooks(vectors, parts, entries, rounds):
    whole = np.floor(1024 * np.array(vectors, np.float64)).astype(np.int64)
    pieces = np.split(whole, parts, 1)
    books = [p[:entries].copy() for p in pieces]
    nearest = lambda p, book: ((p[:, None] - book[None]) ** 2).sum(2).argmin(1)
    for _ in range(rounds):
        for p, book in zip(pieces, books, strict=True):
            own = nearest(p, book)
            for k in set(own):
                book[k] = p[own == k].sum(0) // (own == k).sum()
    own = [nearest(p, book) for p, book in zip(pieces, books, strict=True)]
    return np.stack(own, 1), sum(((p - b[o]) ** 2).sum(1) for p, b, o in zip(pieces, books, own, strict=True)), books


@pytest.mark.parametrize("rounds", [1, 7])
def test_codes_match_plain_k_means(spark, rounds):
    rng = np.random.default_rng(rounds)
    vectors = rng.standard_normal((40, 8))[rng.integers(0, 40, 900)] + 0.05 * rng.standard_normal((900, 8))
    vectors[50:90] = vectors[3]  # equal vectors: ties between equal entries
    rows = [(i, [float(x) for x in v], i % 3, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, own int, near string").repartition(5)
    coded, books = vector_codes.compressed(table, entries=30, rounds=rounds, bounds=6)
    found = coded.orderBy("vec_id").collect()
    codes, errors, expected = plain_codebooks(vectors, 4, 30, rounds)
    assert [r.codes for r in found] == codes.tolist() and [r.error for r in found] == errors.tolist()
    assert all((a == b).all() for a, b in zip(books, expected, strict=True))
    assert [(r.rest.own, r.rest.near) for r in found] == [(i % 3, "x") for i in range(900)]
    back = np.array([r.embedding for r in vector_codes.restored(coded, books).orderBy("vec_id").collect()])
    assert np.abs(((back - vectors) ** 2).sum(1) - errors / 1024**2).max() < 0.1


def test_bounds_spare_most_distances(spark):
    rng = np.random.default_rng(2)
    parts = (1000 * (rng.standard_normal((20, 4))[rng.integers(0, 20, 500)] + 0.02 * rng.standard_normal((500, 4)))).astype(np.int64)
    old, new = parts[:20].copy(), parts[:20] + 1
    held = vector_codes.searched(parts, old, 5)
    now, needed = vector_codes.reassigned(parts, new, np.full(20, 2.0), held, 5)
    assert (now.own == ((parts[:, None] - new) ** 2).sum(2).argmin(1)).all()
    assert (needed <= 5).mean() > 0.9


def test_odd_vectors_have_no_code(spark):
    good = [(i, [float(i), 1.0, -2.5, 0.0]) for i in range(5)]
    odd = [(10, None), (11, []), (12, [float("nan")] * 4), (13, [None, 1.0, 1.0, 1.0]), (14, [1.0, 2.0]), (15, [1e30, 0.0, 0.0, 0.0]), (None, [1.0] * 4), good[2]]
    table = spark.createDataFrame(good + odd, "vec_id bigint, embedding array<float>")
    found = vector_codes.compressed(table)[0].collect()
    assert Counter(r.vec_id for r in found) == Counter([0, 1, 2, 2, 3, 4, 14, 15, None])
    assert all((r.codes is None) == (r.error is None) == (r.vec_id in (14, 15)) for r in found)
    assert vector_codes.compressed(table.where("false"))[0].count() == 0


# ---------------------------------------------------------------------- languages

SYLLABLES = {"aa": ["ta", "re", "lo"], "bb": ["schu", "ig", "ür"], "cc": ["éau", "re", "oix"]}


def spoken(lang, words):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rows = [(i, spoken(lang := draw.choice(list(SYLLABLES)), draw.randint(5, 60)), lang, 1.0) for i in range(400)]
    odd = [(900, None, "aa", 1.0), (901, "", "aa", 1.0), (902, "12 ½ ² _!", "bb", 1.0), (903, spoken("bb", 40_000), None, 1.0), (904, "é", "cc", 1.0), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, score double").repartition(4)
    model = language_kernel.fit_language_model(docs.where(~language_kernel.held_out()), landmarks=30)
    found = language_kernel.with_language(docs, model).collect()
    assert found[0].asDict().keys() == {"doc_id", "text", "lang", "lang_pred", "score"} and len(found) == len(rows) + len(odd)
    unseen = [r for r in found if zlib.crc32(str(r.doc_id).encode()) % 4 == 2 and r.doc_id < 900]
    assert len(unseen) > 60 and sum(r.lang == r.lang_pred for r in unseen) >= 0.97 * len(unseen)
    by_id = {r.doc_id: r for r in found}
    assert all((by_id[i].lang_pred, by_id[i].score) == ("und", 0.0) for i in (900, 901, 902))
    assert by_id[903].lang_pred == "bb" and all(0 <= r.score <= 1 for r in found)
    assert language_kernel.fit_language_model(docs.where("false")) is None
    assert {r.lang_pred for r in language_kernel.with_language(docs, None).collect()} == {"und"}


def test_kernel_counts_shared_ngrams_once(spark):
    import pyarrow as pa
    texts = ["Abcab", "bca", "", None, "é", "x" * 50]
    grams = lambda t: {(t or "").lower().encode()[i : i + n] for n in range(1, 5) for i in range(len((t or "").encode()) - n + 1)}
    text, gram = language_kernel.distinct_grams(pa.array(texts))
    assert np.bincount(text, minlength=len(texts)).tolist() == [len(grams(t)) for t in texts]
    own = np.unique(gram[text == 0])
    shared = language_kernel.presence_product(text, gram, len(texts), own, np.ones((len(own), 1), np.float32))[:, 0]
    assert shared == pytest.approx([len(grams(t) & grams(texts[0])) / max(1, len(grams(t))) ** 0.5 for t in texts])


# --------------------------------------------------------------------- resampling

def plain_features(text, longest):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode())
    return len(words), [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize(("longest", "buckets"), [(2, 97), (3, 10_000)])
def test_resampling_matches_plain_python(spark, longest, buckets):
    texts = [*(spoken(draw.choice(list(SYLLABLES)), draw.randint(1, 80)) for _ in range(300)), None, "", "- !", "One,TWO  one-two\n3 É", "w" * 70_000, "again and " * 900]
    texts += texts[:20]
    target = [spoken("bb", 30) for _ in range(10)] + [None]
    features = [plain_features(t, longest) for t in texts]
    bucket = lambda f: zlib.crc32(f) % buckets
    corpus, wanted = Counter(bucket(f) for _, fs in features for f in fs), Counter(bucket(f) for t in target for f in plain_features(t, longest)[1])
    size, goal = corpus.total(), wanted.total()
    gain = lambda k: math.floor(1000 * math.log((wanted[k] + 1) * (size + buckets) / ((corpus[k] + 1) * (goal + buckets))))
    expected = {}
    for i, (_, fs) in enumerate(features):
        weight = sum(gain(bucket(f)) for f in fs) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = sorted((i for i, (n, _) in enumerate(features) if n >= 20), key=lambda i: (-expected[i][2], i))
    for place, i in enumerate(fit[: 25 * len(fit) // 100]):
        expected[i][3] = place + 1
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id bigint, text string, score double").repartition(4)
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    found = target_resampling.resampled(docs, aims, buckets=buckets, longest=longest).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == expected
    assert target_resampling.resampled(docs.where("false"), aims).count() == 0


def test_runs_with_equal_keys_are_told_apart(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(target_resampling.xxhash, "xxh64_intdigest", lambda b: len(b) % 3)
    words = [spoken("aa", 40), "same same same", "abcdefgh1 abcdefgh2 abcdefgh1"]
    runs = target_resampling.word_runs(pa.array(words), 2)
    table = target_resampling.RunTable(runs, 1 << 30)
    counts = Counter(f for t in words for f in plain_features(t, 2)[1])
    assert sorted(table.counts[table.counts > 0]) == sorted(counts.values())


def test_repeated_ids_and_missing_ones_take_part(spark):
    text = spoken("aa", 30)
    docs = spark.createDataFrame([(1, text)] * 4 + [(None, text)] * 4, "doc_id bigint, text string")
    found = target_resampling.resampled(docs, docs.where(F.lit(False)), percent=50).collect()
    assert len(found) == 8 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4]
