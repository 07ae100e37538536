"""License phrases and fuzzily matched short license notices in texts.

Texts are reduced to lower-case words with single spaces.  A notice that may
have e edits is cut into e + 1 seeds: any match within e edits holds one seed
unchanged, so an exact search for all seeds finds every candidate.  The regex
library's bounded-error matching then checks the words around each seed and
gives the span and its edits.  All work is within one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.textbytes import LOWER, joined, slices, word_spans
from quayside.sources.tables import read_table

#: Phrases that name a license wherever their words stand together.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Short notices to find even with small errors.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "mit-notice": "released under the mit license",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy",
    "bsd-text": "redistribution and use in source and binary forms with or without modification are permitted",
}

#: One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 12

_IS_WORD = np.ones(256, bool)
_IS_WORD[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False

SCHEMA = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
          "labels string, score double, spans array<struct<label:string,word:bigint,n_words:bigint,edits:int>>")


class NoticeSearch:
    """Finds notices within their allowed edits in a string of words."""

    def __init__(self, notices: Mapping[str, str]):
        self.patterns, self.seeds = {}, ahocorasick.Automaton()
        found: dict[str, list] = {}
        for label, notice in notices.items():
            edits = len(notice) // CHARS_PER_EDIT
            cuts = np.linspace(0, len(notice), edits + 2).astype(int)
            for a, b in zip(cuts, cuts[1:], strict=False):
                found.setdefault(notice[a:b], []).append((label, int(a)))
            # A match must begin and end with a word.
            self.patterns[label] = (regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}(?![^ ])"),
                                    len(notice), edits)
        for seed, places in found.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()

    def candidates(self, words: str) -> Iterator[tuple[int, str]]:
        """(where the notice would start, its label) for each seed found."""
        for end, (size, places) in self.seeds.iter(words):
            for label, offset in places:
                yield end + 1 - size - offset, label

    def matches(self, words: str, begins: Iterable[tuple[int, str]]) -> Iterator[tuple[str, int, int, int]]:
        """(label, start, end, edits) of the notices around the candidates, none twice."""
        done: dict[str, int] = {}
        # The regex library allows no extra character right where a search starts, hence a space before the first word.
        words = " " + words
        for start, label in sorted((start + 1, label) for start, label in begins):
            pattern, size, edits = self.patterns[label]
            low = max(start - edits - 1, done.get(label, 0))
            if low > start + edits:
                continue
            # One more character on either side shows whether a word ends there.
            if hit := pattern.search(words, max(0, low), min(len(words), start + size + 2 * edits + 1)):
                if hit.end() < len(words) and words[hit.end()] != " ":
                    continue
                done[label] = hit.end()
                yield label, hit.start() - 1, hit.end() - 1, sum(hit.fuzzy_counts)


def scanned(batches: Iterator[pa.RecordBatch], phrases: Mapping[str, str], notices: Mapping[str, str]) -> Iterator[pa.RecordBatch]:
    """The scan of Arrow batches of (doc_id, text), as ``SCHEMA``."""
    search = NoticeSearch(notices)
    schema = pa.schema([("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")],
                        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                        ("spans", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("n_words", pa.int64()),
                                                      ("edits", pa.int32())])))])
    for batch in slices(batches, "text"):
        data, starts = joined(batch.column("text"))
        data = LOWER[data]
        is_word = _IS_WORD[data]
        after_word = np.concatenate([[False], is_word[:-1]])
        closes = np.zeros(len(data), bool)
        closes[starts[1:] - 1] = True
        keep = is_word | after_word | closes
        plain = np.where(is_word, data, 0x20).astype(np.uint8)[keep]
        ends = np.cumsum(keep)[starts[1:] - 1] - 1
        begins = np.concatenate([[0], ends[:-1] + 1])
        word_at, _ = word_spans(plain, _IS_WORD)
        first = np.searchsorted(word_at, begins)
        counts = np.searchsorted(word_at, ends) - first
        plain[ends] = 0x0A
        # One character for each byte, so that places in the string are places in the bytes.
        words = plain.tobytes().decode("latin-1")
        base: dict[int, list] = {}
        for phrase, label in phrases.items():
            at = words.find(phrase)
            while at >= 0:
                if (not at or words[at - 1] in " \n") and words[at + len(phrase)] in " \n":
                    base.setdefault(int(np.searchsorted(ends, at)), []).append((at, label))
                at = words.find(phrase, at + 1)
        near: dict[int, list] = {}
        for at, label in search.candidates(words):
            doc = int(np.searchsorted(ends, max(at, 0)))
            for d in {doc, int(np.searchsorted(ends, at + search.patterns[label][1] // 2))} & set(range(len(ends))):
                near.setdefault(d, []).append((at - int(begins[d]), label))
        rows = []
        ids = batch.column("doc_id").to_pylist()
        for d, doc_id in enumerate(ids):
            hits, spans, score = base.get(d, ()), [], 0.0
            if hits:
                score = 1.0
            if d in near:
                text = words[begins[d] : ends[d]].rstrip(" ")
                number = lambda at, d=d: int(np.searchsorted(word_at, begins[d] + at) - first[d])
                for label, start, end, edits in search.matches(text, near[d]):
                    spans.append({"label": label, "word": number(start), "n_words": number(end) - number(start), "edits": edits})
                    score = max(score, 1 - edits / search.patterns[label][1])
            places = [int(np.searchsorted(word_at, at) - first[d]) for at, _ in hits]
            labels = {label for _, label in hits}
            rows.append({"doc_id": doc_id, "n_words": int(counts[d]), "n_base": len(hits), "first_word": min(places, default=None),
                         "last_word": max(places, default=None), "base_labels": ",".join(sorted(labels)),
                         "labels": ",".join(sorted(labels | {s["label"] for s in spans})), "score": score, "spans": spans})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are not read), with the columns of ``SCHEMA``.

    ``n_base`` counts all places of ``phrases``; ``first_word`` and ``last_word`` are the
    smallest and largest word number where one starts, null without any.  ``spans``
    lists the notices found with their edits.  ``score`` is 1 with a phrase, else 1
    less the share of edited characters of the best notice, else 0.  Null and empty
    texts have no words and empty labels.  Repeated rows are scanned each.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: scanned(batches, phrases, notices), SCHEMA)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases, notices and their spans in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
