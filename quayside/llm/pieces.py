"""The pieces of a SentencePiece vocabulary with their scores, and its form of a text."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import sentencepiece

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


@dataclass(frozen=True)
class PieceTable:
    """Pieces by their text.  Unknown characters fall back to the ids of their bytes, or else to ``unknown_id``."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: tuple[int, ...]
    unknown_id: int

    @property
    def unknown_score(self) -> float:
        """Below any piece by ten, as SentencePiece scores unknown characters."""
        return min(self.scores.values(), default=0.0) - 10.0

    @property
    def longest(self) -> int:
        return max(map(len, self.scores), default=1)

    @staticmethod
    def words(text: str) -> list[str]:
        """The text with a mark for each space and one in front, cut before the marks that begin a word and at line feeds.

        No piece reaches over such a cut (``read_pieces`` makes sure), so each word can
        be split on its own.
        """
        return _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []


def read_pieces(model_file: str | None = None) -> PieceTable:
    """The vocabulary in ``model_file``, by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names.

    The stored scores are taken as they are: log-probabilities in a unigram model,
    ranks of merges in a merge model.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if crossing := [p for p in map(model.id_to_piece, normal) if SPACE in p.lstrip(SPACE) or "\n" in p and len(p) > 1]:
        raise ValueError(f"pieces reach over the end of a word: {crossing[:5]}")
    by_byte = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if model.is_byte(i)}
    return PieceTable({model.id_to_piece(i): model.get_score(i) for i in normal}, {model.id_to_piece(i): i for i in normal},
                      tuple(by_byte[f"<0x{b:02X}>"] for b in range(256)) if len(by_byte) == 256 else (), model.unk_id())
