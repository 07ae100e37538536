"""Token counts of texts under a unigram piece table.

The texts of a task are cut into words, and its distinct words go into a trie.
The best score of a prefix, and how many pieces it takes, depend on the prefix
alone, so each is computed once per trie node and shared by all words that begin
with it.  The trie is built level by level in numpy: the nodes of one depth are
the distinct prefixes of that length.  A text's count is the sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.pieces import PieceTable, read_pieces
from quayside.llm.textbytes import mixed, slices
from quayside.sources.tables import read_table

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _lookup(table: tuple[np.ndarray, np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Score of each key, -inf for those not in the table."""
    slots, held, scores = table
    at = (keys >> np.uint64(64 - 20)).astype(np.int64)
    out = np.full(len(keys), -np.inf)
    left = np.arange(len(keys))
    place = slots[at]
    while len(left):
        more = (place < len(held) - 1) & (held[place] < keys[left])
        done = ~more
        hit = done & (held[place] == keys[left])
        out[left[hit]] = scores[place[hit]]
        left, place = left[more], place[more] + 1
    return out


class PrefixCounter:
    """Counts pieces of words, given as rows of code points, by dynamic programming over their trie."""

    def __init__(self, pieces: PieceTable):
        self.by_length = {}
        self.unknown = pieces.unknown_score
        for length in {len(p) for p in pieces.scores}:
            found = [(p, s) for p, s in pieces.scores.items() if len(p) == length]
            codes = np.array([[ord(c) for c in p] for p, _ in found], np.uint64)
            keys = mixed(self._running(codes)[:, -1] + np.uint64(length))
            order = np.argsort(keys)
            held = keys[order]
            slots = np.searchsorted(held, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44))
            self.by_length[length] = (np.minimum(slots, len(held) - 1), held, np.array([s for _, s in found])[order])

    @staticmethod
    def _running(codes: np.ndarray) -> np.ndarray:
        """Polynomial hash of each row's prefixes."""
        out = np.empty_like(codes)
        total = np.zeros(len(codes), np.uint64)
        for k in range(codes.shape[1]):
            total = total * _STEP + mixed(codes[:, k])
            out[:, k] = total
        return out

    def counts(self, words: list[str]) -> np.ndarray:
        """Pieces of each distinct word: fewest among the splits of the best score.

        An unknown character scores below all pieces and takes one piece for each
        byte of its UTF-8, as byte fallback does.
        """
        out = np.zeros(len(words), np.int64)
        sizes = np.array([len(w) for w in words])
        alive = np.flatnonzero(sizes)
        flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        begins = np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(words) else sizes
        # Level 0 is the root. Of each level: the hash from the root, best score and count of its nodes.
        levels = [(np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64))]
        above = [np.zeros(len(words), np.int64)]  # each word's node in the last levels
        depth = 0
        powers = np.cumprod([np.uint64(1)] + [_STEP] * max(self.by_length, default=1), dtype=np.uint64)
        while len(alive):
            code = flat[begins[alive] + depth]
            whole = levels[-1][0][above[-1][alive]] * _STEP + mixed(code)
            hashes, first, node = np.unique(whole, return_index=True, return_inverse=True)
            depth += 1
            one = alive[first]  # a word below each new node
            letter = code[first]
            size = 1 + (letter > 0x7F) + (letter > 0x7FF) + (letter > 0xFFFF)
            score = levels[-1][1][above[-1][one]] + self.unknown
            count = levels[-1][2][above[-1][one]] + size.astype(np.int64)
            for back in range(1, len(levels) + 1):
                if back not in self.by_length:
                    continue
                parent = above[-back][one]
                h, s, c = levels[-back]
                held = _lookup(self.by_length[back], mixed(hashes - h[parent] * powers[back] + np.uint64(back)))
                total, more = s[parent] + held, c[parent] + 1
                better = (total > score) | ((total == score) & (more < count))
                score, count = np.where(better, total, score), np.where(better, more, count)
            places = np.zeros(len(words), np.int64)
            places[alive] = node
            levels.append((hashes, score, count))
            above.append(places)
            if len(levels) > max(self.by_length, default=1):
                levels.pop(0)
                above.pop(0)
            ended = sizes[alive] == depth
            out[alive[ended]] = count[node[ended]]
            alive = alive[~ended]
        return out


def count_tokens(docs: DataFrame, pieces: PieceTable) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``docs`` (doc_id, text).

    Words are those of the piece table's own text form, see ``PieceTable.words``.
    Null and empty texts have no tokens.  Repeated rows are counted each.
    """
    held = docs.sparkSession.sparkContext.broadcast(pieces)  # a vocabulary, of fixed size

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(held.value)
        for batch in slices(batches, "text", 16 << 20):
            numbers: dict[str, int] = {}
            each, ends = [], []
            for text in batch.column("text").to_pylist():
                each += [numbers.setdefault(w, len(numbers)) for w in held.value.words(text or "")]
                ends.append(len(each))
            counts = np.concatenate([[0], np.cumsum(counter.counts(list(numbers))[np.array(each, np.int64)])])
            ends = np.array([0, *ends])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(ends)), pa.array(np.diff(counts[ends]))],
                                             ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id bigint, n_words bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Words and tokens of every document under a SentencePiece vocabulary."""
    return count_tokens(read_table(spark, tables_dir, "documents"), read_pieces(model_file))
