"""Unigram vocabulary of a SentencePiece model file, shared by the counter and the codec."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import sentencepiece

SPACE = "▁"
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces with scores, byte pieces for characters without one, and where texts may be cut.

    ``units`` finds stretches whose best segmentations are independent: no piece continues from
    another character into a space, so every best path passes the boundary before a space that
    follows a non-space.  ``automaton`` finds all pieces in a text, as (length, score) by their last
    character, longest first.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    unknown_id: int
    unknown_score: float
    longest: int
    pieces: tuple[str, ...]
    units: re.Pattern
    automaton: ahocorasick.Automaton

    def normalize(self, text: str | None) -> str:
        """Spaces as the vocabulary writes them, with one in front; empty for null or empty text."""
        return SPACE + text.replace(" ", SPACE) if text else ""

    def spell(self, char: str) -> tuple[int, ...]:
        """Ids that stand for a character without a piece."""
        return tuple(self.byte_ids[b] for b in char.encode()) if self.byte_ids else (self.unknown_id,)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> PieceVocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = tuple(model.id_to_piece(i) for i in range(model.get_piece_size()))
    special = [model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)
               for i in range(len(pieces))]
    ids = {p: i for i, p in enumerate(pieces) if not special[i]}
    scores = {p: model.get_score(i) for p, i in ids.items()}
    by_value = {int(pieces[i][3:-1], 16): i for i in range(len(pieces)) if model.is_byte(i)}
    automaton = ahocorasick.Automaton()
    for piece, score in scores.items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    crosses = any(SPACE in p.lstrip(SPACE) for p in ids)
    return PieceVocabulary(
        ids, scores, tuple(by_value[b] for b in range(256)) if by_value else (), model.unk_id(),
        min(scores.values()) - UNKNOWN_PENALTY, max(map(len, ids)), pieces,
        re.compile("(?s).+" if crosses else f"{SPACE}*[^{SPACE}]+|{SPACE}+"), automaton)
