"""Token counts of texts without building their tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character, and the
dynamic program carries two numbers per position: the best score and how many tokens it takes.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .piece_vocabulary import PieceVocabulary, default_model, load_vocabulary

#: Stretches whose counts a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


class PieceCounter(dict):
    """Token count of a normalised stretch of text, remembered once computed.

    Ties are broken as the tokenizer does: of equal scores ending at one character, the one whose
    last piece starts first wins.  The automaton reports longer pieces first, so only a strictly
    better score replaces an earlier one.
    """

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, stretch: str) -> int:
        unknown = self.vocabulary.unknown_score
        best, count = [0.0], [0]
        matches = self.vocabulary.automaton.iter(stretch)
        end, found = next(matches, (-1, None))
        for at, char in enumerate(stretch):
            top, tokens, single = None, 0, False
            while end == at:
                length, score = found
                score += best[at + 1 - length]
                if top is None or score > top:
                    top, tokens = score, count[at + 1 - length] + 1
                single |= length == 1
                end, found = next(matches, (-1, None))
            if not single and (top is None or best[at] + unknown > top):
                top, tokens = best[at] + unknown, count[at] + len(self.vocabulary.spell(char))
            best.append(top)
            count.append(tokens)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(stretch) <= 64:
            self[stretch] = count[-1]
        return count[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; 0 for null or empty text."""
        return sum(map(self.__getitem__, self.vocabulary.units.findall(self.vocabulary.normalize(text))))


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(load_vocabulary(path))


def count_tokens(text: Column | str, model_path: str | None = None) -> Column:
    """Tokens that the unigram model with the file's pieces and scores makes of each text."""
    path = model_path or default_model()

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        counter = piece_counter(path)
        return pa.array([counter.count(t) for t in texts.to_pylist()], pa.int64())

    return count(F.col(text) if isinstance(text, str) else text)
