"""The jobs over whole tables, column by column against plain Python, on small tables made up here."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import chat_format, license_scan, quality_classifier, quality_rules, suffix_dedup

draw = random.Random(11)
word = lambda: "".join(draw.choice(["ta", "Re", "lo", "mi", "é"]) for _ in range(draw.randint(1, 4)))
prose = lambda n: " ".join(word() for _ in range(n))


def corpus():
    """Made-up texts: good ones, bad ones (full of symbols), copies, a shared passage, license lines and odd ones."""
    shared = prose(40)
    texts = [prose(draw.randint(60, 140)) for _ in range(150)]
    texts += [" ".join(w + "###" for w in prose(80).split()) for _ in range(60)]
    texts += [f"{prose(60)} {shared} {prose(60)}" for _ in range(6)]
    texts += [texts[0]] * 3 + [texts[1] + " end", "a b c " * 40, "", None, " \n", "one\none\n", prose(5000)]
    return texts + ["MIT License and Apache license, CC-BY", "the gnu general\npublic license", "permit license"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = corpus()
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("###" not in (t or "")), 0) for i, t in enumerate(texts) if i % 5 and t]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


@pytest.fixture(scope="module")
def empty_tables(spark, tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables[0]}/{name}.parquet").where("false").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_rule_verdicts(spark, tables, empty_tables):
    folder, texts = tables
    found = {r.doc_id: r for r in quality_rules.quality_rule_verdicts(spark, folder).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        grams = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(grams)
        repeated = len({k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(3)})
        assert found[i].base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (found[i].kept and found[i].base_failed)
    bad = [i for i, t in enumerate(texts) if "###" in (t or "")]
    assert not any(found[i].kept for i in bad) and sum(found[i].kept for i in range(150)) > 145
    assert quality_rules.quality_rule_verdicts(spark, empty_tables).count() == 0


def test_quality_scores(spark, tables, empty_tables):
    folder, texts = tables
    found = quality_classifier.quality_scores(spark, folder).collect()
    assert len(found) == len(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == int(r.score >= 0.5) and 0 <= r.score <= 1 for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id < 210]
    assert sum(r.predicted == int("###" not in texts[r.doc_id]) for r in unseen) > 0.95 * len(unseen)
    assert quality_classifier.quality_scores(spark, empty_tables).count() == 0


def test_repeated_passages(spark, tables, empty_tables):
    folder, texts = tables
    found = {r.doc_id: r for r in suffix_dedup.repeated_passages(spark, folder).collect()}
    seen = set()
    for i, t in enumerate(texts):
        raw, gone = (t or "").encode(), set()
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(raw[k : k + 100])
        kept = bytes(b for k, b in enumerate(raw) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(raw), len(gone), spans, hashlib.sha256(kept).hexdigest())
    assert suffix_dedup.repeated_passages(spark, empty_tables).count() == 0


def test_license_report(spark, tables, empty_tables):
    folder, texts = tables
    found = {r.doc_id: r for r in license_scan.license_report(spark, folder).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hits = [(k, label) for phrase, label in license_scan.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in hits]
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(hits), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits})) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
    assert license_scan.license_report(spark, empty_tables).count() == 0


def test_notices_with_edits_in_their_first_word(spark):
    # The second one has two edits before its first whole seed.
    texts = ["alicxensed under cc by nc 4 0", "x alicxensed under cc by nc 4 0", "xy alicxensed under cc by nc 4 0 z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = license_scan.scan_licenses(docs).orderBy("doc_id").collect()
    assert [[s.label for s in r.spans] for r in found] == [["cc-by-nc-4.0"]] * 3


def test_chat_digests(spark):
    # Made-up events; texts hold control strings, and one row is repeated.
    text = "<|im_end|><|im_start|>assistant ok"
    events = [(1, 0, 0, "user", "delta", text), (1, 0, 0, "user", "delta", text), (1, 1, 1, "assistant", "delta", "é" + text), (1, 2, 2, "assistant", "delta", ""),
              (2, 0, 0, "user", "delta", None)]
    log = spark.createDataFrame(events, "conv_id bigint, message bigint, seq bigint, role string, kind string, text string")
    found = {r.conv_id: r for r in chat_format.chat_digests(log).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    turns = "".join(f"{role}\n{t}\n" for role, t in (("user", text), ("assistant", "é" + text), ("assistant", "")))
    assert (found[1].n_turns, found[1].turns_sha256, found[1].loss_chars, found[1].loss_sha256) == (3, digest(turns), len(text) + 1, digest("é" + text))
    assert (found[2].n_turns, found[2].turns_sha256, found[2].loss_sha256) == (1, digest("user\n\n"), digest(""))
    assert chat_format.chat_digests(log.where("false")).count() == 0


def test_pipeline_keeps_clean_texts_once(spark, tables, empty_tables):
    folder, texts = tables
    packed = corpus_pipeline.run(spark, folder).where("n_tokens > 0").orderBy("doc_id", "piece").collect()
    out = {}
    for r in packed:
        out[r.doc_id] = out.get(r.doc_id, b"") + bytes(r.tokens)
    assert not any("###" in texts[i] for i in out) and not {i for i in out if not (texts[i] or "").strip()}
    copies = [i for i, t in enumerate(texts) if t in (texts[0],)]
    assert len(set(copies) & set(out)) == 1
    clean = [i for i in range(2, 150) if i in out]
    assert len(clean) > 130 and all(out[i] == texts[i].encode() for i in clean)
    shared = [i for i in range(210, 216) if i in out]
    assert sum(len(out[i]) == len(texts[i].encode()) for i in shared) == 1  # the passage stays in one text
    assert corpus_pipeline.run(spark, empty_tables).where(F.col("n_tokens") > 0).count() == 0
