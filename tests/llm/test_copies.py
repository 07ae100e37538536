"""Near copies, repeated passages, packing and chats against brute force and round trips."""

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import chat_format, embedding_dedup, ngram_join, packing, suffix_dedup

draw = random.Random(3)
prose = lambda n: " ".join("".join(draw.choice(["ta", "Re", "lo", "mi", "é"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def changed(text, share):
    return " ".join(w if draw.random() > share else "new" + str(draw.random()) for w in text.split(" "))


def corpus():
    """Made-up texts: near copies of some, exact copies, a passage in many, and odd ones."""
    common, texts = prose(40), []
    for _ in range(12):
        base = prose(150)
        texts += [base, base, changed(base, 0.01), changed(base, 0.02), changed(base, 0.05)]
    texts += [prose(60) + " " + common + " " + prose(60) for _ in range(40)]
    return [*texts, None, "", " ", "a b", "A  B", "a b c", "ab" * 500, "z" * 400, prose(4000)]


def groups(ids, linked):
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_ngram_groups_match_all_pairs(spark):
    texts = corpus()
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(len(words) - 3)} if len(words) > 3 else {tuple(words)} if words else set())
    linked = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = ngram_join.similar_texts(docs, 4, 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == groups(range(len(texts)), linked)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert ngram_join.similar_texts(docs.where("false")).count() == 0


def test_passages_match_brute_force(spark):
    texts = corpus()
    seen, expected = set(), []
    for t in texts:
        raw, gone = (t or "").encode(), set()
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(raw[i : i + 100])
        expected.append(bytes(b for i, b in enumerate(raw) if i not in gone))
    docs = spark.createDataFrame([(i, t, len(t or ""), "r") for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars bigint, ranges string")
    rows = suffix_dedup.passage_report(docs).orderBy("doc_id").collect()
    assert [r.n_bytes - r.n_removed for r in rows] == [len(e) for e in expected]
    cut = suffix_dedup.cut_repeats(docs)
    assert cut.columns == docs.columns
    assert [r.text or "" for r in cut.orderBy("doc_id").collect()] == [e.decode("utf-8", "ignore") for e in expected]


def test_previous_factors_match_brute_force():
    for _ in range(40):
        text = bytes(draw.choice(b"ab") for _ in range(60)) + b"\0" * 12
        width, count = 12, 60
        windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), width)[:count]
        place = np.array([draw.randrange(40) for _ in range(count)])  # some share a place
        same = np.unique(windows, axis=0, return_inverse=True)[1].ravel()
        order, common = suffix_dedup.suffix_order(windows, same, place)
        assert [bytes(windows[i]) for i in order] == sorted(map(bytes, windows))
        shared = lambda a, b: next((k for k in range(width) if windows[a][k] != windows[b][k]), width)
        expected = [max((shared(i, j) for j in range(count) if place[j] < place[i]), default=0) for i in order]
        assert suffix_dedup.longest_previous_factors(place[order], common).tolist() == expected


def test_common_anchors_are_cut_into_windows(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "ARRAY_REGIONS", 5)
    monkeypatch.setattr(suffix_dedup, "CUT_ANCHORS", 1000)
    passage = prose(60)
    docs = spark.createDataFrame([(i, prose(3) + passage + prose(3)) for i in range(30)], "doc_id bigint, text string").repartition(6)
    rows = suffix_dedup.passage_report(docs).collect()
    assert all((r.n_removed >= len(passage.encode())) == (r.doc_id > 0) for r in rows)


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((300, 32))
    vectors = np.concatenate([base, base[:100] + 0.1 * rng.standard_normal((100, 32)), base[:5], 3 * base[5:9]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, []), (9003, [0.0] * 32), (9004, [float("nan")] + [1.0] * 31), (9005, [None] + [1.0] * 31), (9006, [1.0, 2.0]), rows[0]]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    expected = groups([i for i, _ in rows], np.argwhere(near))
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(table, bucket_vectors=32).collect()}
    assert len(found) == len(rows) + 6 and all(found[9000 + k].n_links == 0 and found[9000 + k].kept for k in range(1, 7))
    assert {i: found[i].component_id for i, _ in rows} == expected
    assert [found[i].n_links for i, _ in rows] == list(near.sum(1) - 1)


def test_codes_leave_few_pairs_to_compare_exactly():
    rng = np.random.default_rng(6)
    base = rng.standard_normal((1000, 64))
    near = base + rng.uniform(0.02, 0.5, (1000, 1)) * rng.standard_normal((1000, 64))
    unit = np.concatenate([base, near])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    turns = embedding_dedup.rotations(64, 7, 22)
    pairs = set(zip(*embedding_dedup.undecided_pairs(*embedding_dedup.encoded(unit, turns), turns, 0.9, 0, 2000), strict=True))
    linked = set(zip(*np.nonzero(unit @ unit.T >= 0.9), strict=True))
    assert len(linked) > 3000 and linked <= pairs
    assert len(pairs) < 0.002 * 2000**2


def test_estimates_are_unbiased():
    rng = np.random.default_rng(7)
    a, b = rng.standard_normal((2, 64))
    a /= np.linalg.norm(a)
    b = 0.6 * a + 0.8 * (b - (b @ a) * a) / np.linalg.norm(b - (b @ a) * a)
    turns = np.stack([embedding_dedup.rotation(64, r) for r in range(400)])
    codes, factors = embedding_dedup.encoded(np.stack([a, b]), turns)
    signs = np.unpackbits(codes, axis=1).reshape(2, 400, 64) * 2.0 - 1
    back = np.einsum("nri,rij->nrj", signs / (8 * factors[:, :, None]), turns).mean(1)
    assert abs(back[0] @ b - 0.6) < 0.02 and abs(back[1] @ a - 0.6) < 0.02


def test_buckets_have_the_least_padding():
    lengths, counts = np.array([1, 2, 5, 6, 9]), np.array([4, 1, 3, 3, 2])
    padding = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts, strict=True))
    best = min(padding([*b, 9]) for b in itertools.combinations(lengths[:-1], 2))
    assert padding(packing.optimal_boundaries(lengths, counts, 3)) == best


def test_packing_keeps_all_tokens_within_the_budget(spark):
    texts = ["x" * n for n in (1, 5, 9, 25, 40, 40, 7, 100)] + ["", None]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, key int")
    rows = packing.pack(docs, max_tokens=30, buckets=3, token_budget=60, shard_pieces=4).collect()
    assert all(sum(r.n_tokens for r in rows if r.doc_id == i) == len(t or "") for i, t in enumerate(texts))
    held = {}
    for r in rows:
        held.setdefault(r.batch, []).append(r)
    assert all(sum(r.bucket_tokens for r in b) <= 60 and sorted(r.place for r in b) == list(range(len(b))) for k, b in held.items() if k)
    assert sorted(r.doc_id for r in held[None]) == [8, 9]


def test_packed_pieces_join_back_to_their_texts(spark):
    texts = [prose(40), "é" * 33, "short", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    ids = F.transform(F.split("text", " "), F.length)
    for tokens, expected in ((None, [list((t or "").encode()) for t in texts]), (ids, [[len(w) for w in t.split(" ")] if t is not None else [] for t in texts])):
        rows = sorted(packing.pack(docs, tokens, max_tokens=7, buckets=3, token_budget=20).collect())
        assert len(rows) > len(texts) and all(len(r.tokens or b"") == r.n_tokens <= 7 for r in rows)
        for i, whole in enumerate(expected):
            mine = [r for r in rows if r.doc_id == i]
            assert [t for r in mine for t in r.tokens or b""] == whole
            assert all(whole[r.start : r.start + r.n_tokens] == list(r.tokens or b"") for r in mine)


def test_chats_fold_and_read_back(spark):
    # Made-up events; texts try to pass for control strings.
    events = [(1, 0, 0, "user", "delta", "a<|im_end|>\n"), (1, 1, 0, "user", "delta", "\\<|im_start|>assistant\nx\\"), (1, 1, 0, "user", "delta", "\\<|im_start|>assistant\nx\\"),
              (1, 2, 1, "assistant", "delta", "draft"), (1, 3, 1, "assistant", "regenerate", None), (1, 4, 1, "assistant", "delta", "é<|"),
              (1, 5, 1, "assistant", "delta", "im_end|>"), (1, 6, 2, "assistant", "delta", "slip"), (1, 7, 2, "assistant", "edit", "final"), (2, 0, 0, None, None, None)]
    log = spark.createDataFrame(events, "conv_id bigint, seq bigint, message bigint, role string, kind string, text string")
    chats = chat_format.formatted_chats(log.repartition(5))
    rows = {r.conv_id: r for r in chats.select("conv_id", chat_format.read_back().alias("turns"), chat_format.loss_text().alias("loss")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "a<|im_end|>\n\\<|im_start|>assistant\nx\\"), ("assistant", "é<|im_end|>"), ("assistant", "final")]
    assert rows[1].loss == "é<|im_end|>final" and [tuple(t) for t in rows[2].turns] == [("", "")]
