"""Text statistics, rules, classifier, license scan and token counts against plain Python."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.llm import license_scan, pieces, piece_lattice, quality_classifier, quality_rules, token_counts

# All texts are made up for the tests.
ODD = ["", None, " \n\t", "one", "a b c a b c", "x " * 3000, "# $ & | < >\nsame line\nsame line\n", "Ünïcode wörds ÉÉ", "a\r\nb\vc\fd"]
LONG = " ".join(f"word{i % 977}" for i in range(20_000))


def documents(spark, texts):
    # The extra columns clash with names that the operators use.
    return spark.createDataFrame([(i, t, "x", 1.0) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, words string, score double")


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    repeated = {j for i, g in enumerate(grams) if often[g] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_plain_python(spark):
    texts = [*ODD, LONG, "a a a a", "a b a b a"]
    rows = quality_rules.with_statistics(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r.statistics[c] for c in quality_rules.COUNTS[:5]) for r in rows] == [plain_statistics(t) for t in texts]
    assert rows[0].words == "x"


def good_and_bad(n):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice(["ta", "re", "lo", "mi"]) for _ in range(draw.randint(1, 4)))
    good = [" ".join(word() for _ in range(draw.randint(60, 120))) for _ in range(n)]
    return [t if i % 3 else " ".join(w + "###" for w in t.split()) for i, t in enumerate(good)]


def test_rules_and_classifier_tell_bad_texts_apart(spark):
    texts = good_and_bad(240)
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(len(texts))] + [(1, 0), (None, 1), (5, None)],
                                   "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs, labels).collect()}
    assert kept == {i for i in range(len(texts)) if i % 3}
    model = quality_classifier.fit_quality_model(quality_classifier.labelled_texts(docs, labels))
    scored = quality_classifier.with_score(docs, model, into="chance").where(quality_classifier.held_out()).collect()
    assert sum((r.chance >= 0.5) == (r.doc_id % 3 > 0) for r in scored) > 0.95 * len(scored)
    none = labels.where("false")
    assert quality_rules.keep_good_documents(docs, none).count() == len(texts)
    assert quality_classifier.keep_good_documents(docs, quality_classifier.labelled_texts(docs, none)).count() == len(texts)


def test_scores_do_not_depend_on_how_many_texts_are_drawn(spark):
    # Labels that say nothing about the text: every score should be near the share of good ones.
    texts = [t.replace("#", "") for t in good_and_bad(1500)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 10 > 1)) for i in range(len(texts))], "doc_id bigint, quality int")
    for most, sample in ((3000, 1500), (3000, 150), (150, 1500)):
        model = quality_classifier.fit_quality_model(quality_classifier.labelled_texts(docs, labels, most), sample)
        mean = quality_classifier.with_score(docs, model).agg(F.avg("score")).first()[0]
        assert abs(mean - 0.8) < 0.08


def test_every_labelled_text_is_learned_from(spark):
    docs = spark.range(12_000).selectExpr("id as doc_id", "concat('text ', id) as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    labelled = quality_classifier.labelled_texts(docs, labels)
    assert labelled.count() == docs.where(~quality_classifier.held_out()).count() > 7000
    # Each phrase stands in one text of many. The dictionaries are merged from several groups.
    texts = [(i, f"{'good' if i % 2 else 'bad'} phrase number {i}.", i % 2) for i in range(4000)]
    model = quality_classifier.fit_quality_model(spark.createDataFrame(texts, "doc_id int, text string, quality int"), sample_texts=100)
    for content, label in ((model.good, 1), (model.bad, 0)):
        assert 900 < sum(t.encode() in content for _, t, q in texts if q == label) < 1100


def test_sizes_of_labelled_texts_move_no_text(spark, tmp_path):
    documents(spark, good_and_bad(30)).write.parquet(f"{tmp_path}/docs")
    labels = spark.range(30).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    labelled = quality_classifier.labelled_texts(spark.read.parquet(f"{tmp_path}/docs"), labels)
    plan = labelled.where("length(text) > 0").groupBy("quality").agg(F.sum("text_bytes"), F.min("text_hash"))._jdf.queryExecution().optimizedPlan().toString()
    joined = re.sub(r"\([^()]*\)", "", plan[plan.index("Join Inner"):].splitlines()[1])  # without the arguments of functions
    assert "text_bytes#" in joined and " text#" not in joined and "[text#" not in joined
    assert "Broadcast" not in labelled._jdf.queryExecution().executedPlan().toString()


def test_long_texts_are_learned_from(spark):
    texts = [" ".join([t] * 150) for t in good_and_bad(24)]
    assert min(map(len, texts)) > 45_000
    labelled = spark.createDataFrame([(i, t, int(i % 3 > 0)) for i, t in enumerate(texts)], "doc_id bigint, text string, quality int")
    assert quality_classifier.fit_quality_model(labelled) is not None
    assert quality_classifier.fit_quality_model(labelled, sample_bytes=1000) is not None


def test_dictionaries_learn_from_all_texts():
    draw = random.Random(2)
    noise = lambda: "".join(draw.choice("abcdefghij") for _ in range(300))
    texts = [(noise() + phrase + noise()).encode() for phrase in (" first of two phrases ", " second of two phrases ") for _ in range(100)]
    held = quality_classifier.dictionary(texts, 4096)
    assert len(held) <= 4096 and b"first of two phrases" in held and b"second of two phrases" in held


def test_threshold_follows_the_good_texts_it_may_lose(spark):
    # A fifth of the bad texts is labelled good, so no bad text scores near 0.
    texts = good_and_bad(600)
    labelled = spark.createDataFrame([(i, t, int(i % 3 > 0 or i % 5 == 0)) for i, t in enumerate(texts)], "doc_id bigint, text string, quality int")
    kept = [r.doc_id % 3 > 0 for r in quality_classifier.keep_good_documents(labelled, labelled, 0.15).collect()]
    assert kept.count(False) < 20 and kept.count(True) > 320


def test_scores_are_defined_for_odd_texts(spark):
    docs = documents(spark, [*ODD, LONG])
    assert [r.score for r in quality_classifier.with_score(docs, None).orderBy("doc_id").collect()] == [
        0.5 if t else 0.0 for t in [*ODD, LONG]]


def test_license_phrases_and_fuzzy_notices(spark):
    texts = ["Under the MIT\n License; mit license", "permit license", "cc by cc-by CC BY.", "licensed under the apache licence version 2.0 ok",
             "x licensed undr the apache license, version 2.0", *ODD, "mit", "license", LONG + " apache license"]
    rows = license_scan.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows[:3]] == [(2, 2, 4, "mit"), (0, None, None, ""), (3, 0, 4, "cc-by")]
    assert [(s.label, s.word, s.edits) for s in rows[3].spans] == [("apache-2.0", 0, 1)]
    assert [(s.label, s.word, s.edits) for s in rows[4].spans] == [("apache-2.0", 1, 1)] and rows[4].base_labels == "apache"
    assert all(r.n_base == 0 and r.labels == "" for r in rows[5:-1]) and (rows[-1].n_base, rows[-1].first_word) == (1, 20_000)
    assert [r.n_words for r in rows] == [len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())) for t in texts]


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """A small made-up unigram model with byte fallback, for the library to encode with."""
    from sentencepiece import sentencepiece_model_pb2 as model_pb2
    model = model_pb2.ModelProto()
    kinds = model_pb2.ModelProto.SentencePiece
    for piece, score, kind in [("<unk>", 0, kinds.UNKNOWN), ("<s>", 0, kinds.CONTROL), ("</s>", 0, kinds.CONTROL),
                               *[(f"<0x{b:02X}>", 0, kinds.BYTE) for b in range(256)],
                               *[(p, -1.0 - i * 0.375, kinds.NORMAL) for i, p in enumerate(
                                   ["▁", "▁th", "e", "the", "▁the", "r", "er", "ere", "t", "h", "a", "▁a", "at", "▁▁", "hat", "b", "c", "ab", "bc"])]]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    path = tmp_path_factory.mktemp("model") / "small.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_encoding_counts_and_decoding_match_the_library(spark, unigram):
    import sentencepiece
    library, table = sentencepiece.SentencePieceProcessor(model_file=unigram), pieces.read_pieces(unigram)
    draw = random.Random(2)
    texts = [*ODD, "there that  the", "é\nthe ", *["".join(draw.choice("there abc") for _ in range(draw.randint(1, 40))) for _ in range(60)]]
    docs = documents(spark, texts)
    rows = piece_lattice.decode(piece_lattice.encode(docs, table), table).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    score = lambda ids: round(sum(library.get_score(i) for i in ids), 3)
    assert [score(r.tokens) for r in rows] == [score(library.encode(t or "")) for t in texts]
    counts = token_counts.count_tokens(docs, table).orderBy("doc_id").collect()
    assert [r.n_tokens for r in counts] == [len(r.tokens) for r in rows]
    assert piece_lattice.encode(docs.where("false"), table).count() == 0 == token_counts.count_tokens(docs.where(F.lit(False)), table).count()


def test_lattices_of_long_texts_stay_in_their_tasks(spark, unigram):
    table = pieces.read_pieces(unigram)
    draw = random.Random(3)
    texts = ["".join(draw.choice("there abcé") for _ in range(3000)), "there" * 700, "\0é \0"]
    encoded = piece_lattice.encode(documents(spark, texts), table)
    assert "Exchange" not in encoded._jdf.queryExecution().toString()

    def best(text):
        """(score, -ids) of the best split, by plain dynamic programming."""
        marked = "▁" + text.replace(" ", "▁")
        paths = [(0.0, 0)]
        for end in range(1, len(marked) + 1):
            letter = marked[end - 1]
            known = [(marked[start:end], start) for start in range(max(0, end - 4), end) if marked[start:end] in table.scores]
            paths.append(max([(paths[start][0] + table.scores[piece], paths[start][1] - 1) for piece, start in known]
                             + [(paths[-1][0] + table.unknown_score, paths[-1][1] - len(letter.encode()))] * (letter not in table.scores)))
        return paths[-1]

    rows = piece_lattice.decode(encoded, table).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == texts
    assert [len(r.tokens) for r in rows] == [-best(t)[1] for t in texts]
