"""SentencePiece encoding and decoding with a Viterbi search that emits ids as it reads.

The search keeps scores for the last few characters only, as many as the longest piece has.  As
soon as the best paths to all of them share a boundary, everything before it is settled: those ids
are committed and their back pointers dropped, so memory doesn't grow with the text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from .piece_vocabulary import SPACE, PieceVocabulary, default_model, load_vocabulary

#: Stretches whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def viterbi_ids(text: str, vocabulary: PieceVocabulary) -> Iterator[list[int]]:
    """Ids of normalised ``text`` in runs, each committed once no later character can change it.

    Of equal scores ending at one character, the one whose last piece starts first wins.
    """
    longest, unknown = vocabulary.longest, vocabulary.unknown_score
    ids, check = vocabulary.ids, 4 * vocabulary.longest
    done = 0  # everything before this character is committed
    best, back = [0.0], [0]  # by boundary from ``done`` on: best score, length of the last piece
    matches = vocabulary.automaton.iter(text)
    stop, found = next(matches, (-1, None))

    def commit(end: int) -> list[int]:
        out: list[int] = []
        while end > 0:
            piece = text[done + end - back[end]:done + end]
            known = ids.get(piece)
            out.extend((known,) if known is not None else reversed(vocabulary.spell(piece)))
            end -= back[end]
        return out[::-1]

    for at in range(len(text)):
        top, size, single = None, 1, False
        while stop == at:
            length, score = found
            single |= length == 1
            if at + 1 - length >= done:
                score += best[-length]
                if top is None or score > top:
                    top, size = score, length
            stop, found = next(matches, (-1, None))
        if not single and (top is None or best[-1] + unknown > top):
            top, size = best[-1] + unknown, 1
        best.append(top)
        back.append(size)
        if len(best) > check:
            live = set(range(len(best) - longest, len(best)))
            while len(live) > 1:
                last = max(live)
                live.remove(last)
                live.add(last - back[last])
            shared = live.pop()
            if shared:
                yield commit(shared)
                best, back, done = best[shared:], [0, *back[shared + 1:]], done + shared
            check = len(best) + 4 * longest
    if len(best) > 1:
        yield commit(len(best) - 1)


def _short_ids(text: str, vocabulary: PieceVocabulary) -> list[int]:
    """What :func:`viterbi_ids` gives for a text so short that nothing is settled before its end, and whose
    characters are all pieces themselves."""
    best, back = [0.0] + [-inf] * len(text), [0] * (len(text) + 1)
    for stop, (length, score) in vocabulary.automaton.iter(text):
        score += best[stop + 1 - length]
        if score > best[stop + 1]:
            best[stop + 1], back[stop + 1] = score, length
    out, end = [], len(text)
    while end:
        out.append(vocabulary.ids[text[end - back[end]:end]])
        end -= back[end]
    return out[::-1]


class PieceEncoder(dict):
    """Ids of a stretch as 32-bit integers in a byte string, remembered once computed."""

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.letters = frozenset(piece for piece in vocabulary.ids if len(piece) == 1)

    def __missing__(self, stretch: str) -> bytes:
        if len(stretch) <= self.vocabulary.longest and self.letters.issuperset(stretch):
            ids = array("i", _short_ids(stretch, self.vocabulary)).tobytes()
        else:
            ids = b"".join(array("i", run).tobytes() for run in viterbi_ids(stretch, self.vocabulary))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(stretch) <= 64:
            self[stretch] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        stretches = self.vocabulary.units.findall(self.vocabulary.normalize(text))
        return b"".join(map(self.__getitem__, stretches))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(load_vocabulary(path))


@lru_cache(maxsize=2)
def piece_bytes(path: str) -> list[bytes]:
    """What each id decodes to: its text or, for byte pieces, one byte; control ids are silent."""
    vocabulary = load_vocabulary(path)
    out = [piece.encode() if piece in vocabulary.ids else b"" for piece in vocabulary.pieces]
    for value, i in enumerate(vocabulary.byte_ids):
        out[i] = bytes([value])
    return out


def decode_ids(ids: np.ndarray, pieces: list[bytes]) -> str:
    """Text of ``ids``; pieces are joined before they are decoded, since bytes may add up to characters."""
    text = b"".join(map(pieces.__getitem__, ids.tolist())).decode(errors="replace").replace(SPACE, " ")
    return text[1:] if text.startswith(" ") else text


def encode_pieces(text: Column | str, model_path: str | None = None) -> Column:
    """Piece ids of each text as an array; empty for null or empty text."""
    path = model_path or default_model()

    @F.arrow_udf(ArrayType(IntegerType(), containsNull=False))
    def encode(texts: pa.Array) -> pa.Array:
        encoder = piece_encoder(path)
        runs = [encoder.encode(t) for t in texts.to_pylist()]
        offsets = np.cumsum([0, *(len(r) // 4 for r in runs)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(runs), np.int32))

    return encode(F.col(text) if isinstance(text, str) else text)


def decode_pieces(ids: Column | str, model_path: str | None = None) -> Column:
    """Text of each id array; null stays null."""
    path = model_path or default_model()

    @F.arrow_udf(StringType())
    def decode(arrays: pa.Array) -> pa.Array:
        pieces = piece_bytes(path)
        return pa.array([None if not a.is_valid else decode_ids(a.values.to_numpy(zero_copy_only=False), pieces)
                         for a in arrays], pa.string())

    return decode(F.col(ids) if isinstance(ids, str) else ids)
