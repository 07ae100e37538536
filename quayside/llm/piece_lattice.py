"""SentencePiece encoding by a relational lattice, and decoding.

Every task cuts its texts into words.  The substrings of its distinct words are joined
to the piece table, one letter further at a time, so a substring is followed only as
long as some piece begins with it.  The pieces found are the edges of the words'
lattices.  They are ordered by where they end and folded into the best path of each
word, for all words at once.  No text or word leaves its task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayside.llm.pieces import SPACE, PieceTable, read_pieces
from quayside.llm.textbytes import slices
from quayside.sources.tables import read_table

#: Bytes of text whose words are looked up together, each distinct one once, and the distinct words whose lattices are built at once.
SLICE_BYTES, LATTICE_WORDS = 4 << 20, 15_000
#: Rows decoded at once.
DECODED_ROWS = 256
_LETTER_BITS = 21  # hold any code point


class PieceLattice:
    """The piece table as steps from one prefix of a piece to the next, and the lattices of words over it."""

    def __init__(self, pieces: PieceTable):
        steps: dict[int, int] = {}
        piece_at = {}
        for number, piece in enumerate(pieces.scores):
            prefix = 0
            for letter in piece:
                prefix = steps.setdefault(prefix << _LETTER_BITS | ord(letter), len(steps) + 1)
            piece_at[prefix] = number
        # A hash table with linear probing, at most a quarter full, and room behind the last slot.
        bits = len(steps).bit_length() + 2
        self.shift = np.uint64(64 - bits)
        self.keys, self.prefixes = np.full(2 << bits, -2), np.zeros(2 << bits, np.int64)
        slots = self._slots(np.array([*steps], np.int64)).tolist()
        for slot, (key, prefix) in zip(slots, steps.items(), strict=True):
            while self.keys[slot] != -2:
                slot += 1
            self.keys[slot], self.prefixes[slot] = key, prefix
        self.piece_at = np.array([piece_at.get(prefix, -1) for prefix in range(len(steps) + 1)], np.int64)
        self.scores = np.array(list(pieces.scores.values()), np.float64)
        self.ids = pa.array([[pieces.ids[piece]] for piece in pieces.scores], pa.list_(pa.int32()))
        self.byte_ids, self.unknown_id, self.unknown_score = pieces.byte_ids, pieces.unknown_id, pieces.unknown_score

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def _joined(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(whether each key is a step, the prefix that it leads to)."""
        slots = self._slots(keys)
        held = self.keys[slots]
        left = np.flatnonzero((held != keys) & (held != -2))
        while len(left):
            slots[left] += 1
            held[left] = self.keys[slots[left]]
            left = left[(held[left] != keys[left]) & (held[left] != -2)]
        return held == keys, self.prefixes[slots]

    def edges(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every substring that is a piece, and of every single letter, with piece -1 if it is none.

        Shorter ones come first.  A letter of -1 ends a word.
        """
        start, prefix, length = np.flatnonzero(letters >= 0), 0, 0
        alone, found = np.ones(len(letters), bool), []
        alone[letters < 0] = False
        while len(start):
            held, prefix = self._joined(prefix << _LETTER_BITS | letters[start + length])
            start, prefix, length = start[held], prefix[held], length + 1
            piece = self.piece_at[prefix]
            whole = piece >= 0
            found.append((start[whole], start[whole] + length, piece[whole]))
            if length == 1:
                alone[start[whole]] = False
        rest = np.flatnonzero(alone)
        return tuple(map(np.concatenate, zip((rest, rest + 1, np.full(len(rest), -1)), *found, strict=True)))

    def best_paths(self, words: list[str]) -> pa.ListArray:
        """The ids of each word's path of the best total score.

        Of paths with equal scores the one with fewer ids wins, then the one with the shorter last
        piece.  A letter that is no piece scores below all pieces and gives the ids of its bytes.
        """
        if not words:
            return pa.array([], pa.list_(pa.int32()))
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        letters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        letters[ends] = -1
        begins = np.concatenate([[0], ends[:-1] + 1])
        start, end, piece = self.edges(letters)
        unknown = piece < 0
        others, number = np.unique(letters[start[unknown]], return_inverse=True)
        piece[unknown] = len(self.ids) + number
        ids = pa.concat_arrays([self.ids, pa.array([[self.byte_ids[b] for b in chr(c).encode()] if self.byte_ids else [self.unknown_id]
                                                    for c in others], self.ids.type)])
        sizes = ids.value_lengths().to_numpy().astype(np.int64)
        scores = np.concatenate([self.scores, np.full(len(others), self.unknown_score)])

        reach = end - np.repeat(begins, ends - begins + 1)[start]  # letters from the word's begin to the edge's end
        order = np.argsort(reach * len(letters) + end, kind="stable")
        start, end, piece, reach = start[order], end[order], piece[order], reach[order]
        score, spent = np.zeros(len(letters)), np.zeros(len(letters), np.int64)  # of the best path to each place
        origin, last = np.full(len(letters), -1), np.zeros(len(letters), np.int64)
        for low, high in pairwise(np.searchsorted(reach, np.arange(1, reach[-1] + 2))):
            s, e, p = start[low:high], end[low:high], piece[low:high]
            heads = np.flatnonzero(np.diff(e, prepend=-1))
            group = np.diff(heads, append=len(e))
            total, used = score[s] + scores[p], spent[s] + sizes[p]
            top = np.maximum.reduceat(total, heads)
            tied = total == np.repeat(top, group)
            fewest = np.minimum.reduceat(np.where(tied, used, np.iinfo(np.int64).max), heads)
            best = np.flatnonzero(tied & (used == np.repeat(fewest, group)))
            best = best[np.searchsorted(best, heads)]
            at = e[heads]
            score[at], spent[at], origin[at], last[at] = top, fewest, s[best], p[best]

        on_path, at = np.zeros(len(letters), bool), ends
        while len(at):
            on_path[at] = True
            at = origin[at]
            at = at[origin[at] >= 0]
        taken = ids.take(pa.array(last[on_path]))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(spent[ends])]), pa.int32()), taken.flatten())


def encode(docs: DataFrame, pieces: PieceTable) -> DataFrame:
    """(doc_id, text, tokens) for every row of ``docs``: the ids of each text's pieces.

    The result is that of a SentencePiece unigram model with these pieces and
    scores, a mark in front of the text and no other normalisation.  A null or
    empty text has no tokens.  Repeated rows are encoded each; other columns are
    not read.
    """
    held = docs.sparkSession.sparkContext.broadcast(PieceLattice(pieces))  # a vocabulary, of fixed size

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            numbers = defaultdict(count().__next__)  # of the distinct words
            each, ends = [], [0]
            for text in batch.column("text").to_pylist():
                each += map(numbers.__getitem__, PieceTable.words(text or ""))
                ends.append(len(each))
            words = list(numbers)
            paths = [held.value.best_paths(words[i : i + LATTICE_WORDS]) for i in range(0, len(words) or 1, LATTICE_WORDS)]
            found = pa.concat_arrays(paths).take(pa.array(each, pa.int64()))
            offsets = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int32)[ends]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), found.flatten())],
                                             ["doc_id", "text", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id bigint, text string, tokens array<int>")


def decode(encoded: DataFrame, pieces: PieceTable, into: str = "decoded") -> DataFrame:
    """``encoded`` (with a column ``tokens``) and the text of its tokens; null tokens give an empty text."""
    fields = [f for f in encoded.schema.fields if f.name != into]
    texts = {i: p.encode() for p, i in pieces.ids.items()} | {i: bytes([b]) for b, i in enumerate(pieces.byte_ids)}
    table = [texts.get(i, b"") for i in range(max(texts, default=-1) + 2)]  # the last stands for ids that are no piece

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.array(table, pa.binary())
        for batch in (b.slice(i, DECODED_ROWS) for b in batches for i in range(0, b.num_rows, DECODED_ROWS)):
            tokens = batch.column("tokens")
            ids = pc.fill_null(tokens.flatten(), -1).to_numpy()
            found = held.take(pa.array(np.where((ids >= 0) & (ids < len(held)), ids, len(held) - 1)))
            ends = np.cumsum(pc.fill_null(tokens.value_lengths(), 0).to_numpy(), dtype=np.int32)
            whole = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), found), b"")
            out = pa.array((raw.as_py().decode("utf-8", "replace").replace(SPACE, " ")[1:] for raw in whole), pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in fields], out], [*[f.name for f in fields], into])

    return encoded.select(*[f.name for f in fields]).mapInArrow(joined, StructType([*fields, StructField(into, StringType())]))


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they decode to its exact text."""
    pieces = read_pieces(model_file)
    out = decode(encode(read_table(spark, tables_dir, "documents"), pieces), pieces)
    return out.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens",
                      (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"))
