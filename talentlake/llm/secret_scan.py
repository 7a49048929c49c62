"""Secrets in texts: known forms, and random strings that no known form covers.

Long tokens are scored under two character Markov models, one of random strings and one of
ordinary identifiers, both trained from labelled samples.  A token is reported when it is far
likelier under the first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import let, matches_of

#: Known forms: pattern, group that holds the secret, and its least length.
KNOWN = {
    "assign": ("(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
#: Characters of tokens; any other counts as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Tokens that the models score.
TOKEN = "[A-Za-z0-9+/_=-]{16,}"


def known_secrets(text: Column) -> Column:
    """Array of (start, end, kind, value) of the known forms, by start and then in the order of ``KNOWN``."""
    found = F.concat(*(matches_of(text, pattern, kind, group, least) for kind, (pattern, group, least) in KNOWN.items()))
    ranks = F.array(*map(F.lit, KNOWN))
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(
        s["start"], F.array_position(ranks, s["kind"]).alias("rank"), s["end"], s["value"])))
    return F.transform(ordered, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(ranks, (s["rank"] - 1).cast("int")).alias("kind"),
        s["value"].alias("value")))


def _symbols(token: Column) -> Column:
    """Position of each character in the alphabet, from 1; 0 for any other."""
    return F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio of each pair of neighbouring characters, random against ordinary."""

    ratios: tuple[float, ...]
    #: Negative log-likelihood of each pair among ordinary identifiers alone.
    surprises: tuple[float, ...] = (0.0,) * (len(ALPHABET) + 1) ** 2
    #: Mean ratio per pair, and in all, from which a token is reported.
    least_mean: float = 0.5
    least_total: float = math.log(1e6)
    #: The same mean for tokens without digits, which are mostly words.
    least_letter_mean: float = 2.5

    def score(self, token: Column, values: tuple[float, ...] | None = None) -> Column:
        """Ratio in all, or the sum of other ``values`` of pairs; tokens are taken from their second character on."""
        size, table = len(ALPHABET) + 1, F.array(*map(F.lit, values or self.ratios))
        return let(_symbols(token), lambda at: F.aggregate(
            F.sequence(F.lit(1), F.size(at) - 1), F.lit(0.0),
            lambda total, i: total + F.get(table, F.get(at, i - 1) * size + F.get(at, i))))

    def is_random(self, token: Column) -> Column:
        """Whether to report a token; digits alone are a number.

        Without digits, a token's letters are held against random ones regardless of case, as capitals
        inside a word are common in code and rare in other texts.
        """
        def beyond(total: Column, pairs: Column, least_mean: float) -> Column:
            return (total >= self.least_total) & (total >= least_mean * pairs)

        mixed = let(self.score(token), lambda total: beyond(total, F.length(token) - 1, self.least_mean))
        letters = let(F.lower(F.regexp_replace(token, "[^A-Za-z]", "")), lambda word: F.when(F.length(word) > 1, let(
            self.score(word, self.surprises) - math.log(26) * (F.length(word) - 1),
            lambda total: beyond(total, F.length(word) - 1, self.least_letter_mean))).otherwise(False))
        return F.when(~token.rlike("[A-Za-z]"), False).when(token.rlike("[0-9]"), mixed).otherwise(letters)


def train_model(samples: DataFrame, value: str = "value", secret: str = "is_secret") -> SecretModel:
    """Fit both models to labelled strings.

    Pairs of characters are counted per label, in a table no larger than the squared alphabet.  Each
    random character starts as equally likely; ordinary ones as likely as their overall share, so
    a few samples are enough, and without any no token is reported.
    """
    size = len(ALPHABET) + 1
    pairs = (samples.where(F.length(value) > 1).select(F.col(secret).alias("secret"), let(_symbols(F.col(value)), lambda at: F.transform(
        F.sequence(F.lit(1), F.size(at) - 1), lambda i: F.get(at, i - 1) * size + F.get(at, i))).alias("pairs"))
        .select("secret", F.explode("pairs").alias("pair")).groupBy("secret", "pair").count().collect())
    counts = {True: [0.0] * size**2, False: [0.0] * size**2}
    for row in pairs:
        counts[row["secret"]][row["pair"]] += row["count"]
    if not any(counts[False]):
        return SecretModel((0.0,) * size**2)

    def shares(label: bool, prior: list[float], weight: float) -> list[float]:
        out = []
        for first in range(size):
            own = counts[label][first * size:(first + 1) * size]
            out += [(n + weight * p) / (sum(own) + weight) for n, p in zip(own, prior)]
        return out

    total = sum(counts[False])
    overall = [(sum(counts[False][i::size]) + 1) / (total + size) for i in range(size)]
    random, ordinary = shares(True, [1 / size] * size, size), shares(False, overall, 10.0)
    return SecretModel(tuple(round(math.log(a / b), 4) for a, b in zip(random, ordinary)),
                       tuple(round(-math.log(b), 4) for b in ordinary))


def labelled_samples(documents: DataFrame, text: str = "text", rows: int = 20_000) -> DataFrame:
    """Labelled strings from about ``rows`` documents: values of known forms, and other words.

    Words of six letters or more that no known form covers stand for ordinary identifiers.
    """
    total = documents.count()
    sample = documents.sample(fraction=min(1.0, rows / max(total, 1)), seed=1).select(F.col(text).alias("text"))
    secrets = sample.select(F.explode(F.transform(known_secrets(F.col("text")), lambda s: s["value"])).alias("value"))
    blanked = F.col("text")
    for pattern, _, _ in KNOWN.values():
        blanked = F.regexp_replace(blanked, pattern, " ")
    words = sample.select(F.explode(F.regexp_extract_all(blanked, F.lit("[A-Za-z][A-Za-z_-]{5,}"), F.lit(0))).alias("value"))
    return secrets.withColumn("is_secret", F.lit(True)).union(words.withColumn("is_secret", F.lit(False)))


def find_secrets(text: Column | str, model: SecretModel) -> Column:
    """All secrets of a text as (start, end, kind, value), by start; none for null.

    Spans of the known forms come as they are.  Random strings are added where they don't overlap one.
    """
    text = F.col(text) if isinstance(text, str) else text

    def with_random(known: Column) -> Column:
        tokens = F.filter(matches_of(text, TOKEN, RANDOM), lambda t: model.is_random(t["value"]) & ~F.exists(
            known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
        return F.when(F.size(tokens) == 0, known).otherwise(F.array_sort(F.concat(known, tokens), lambda a, b: (
            F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0))))

    return let(known_secrets(text), with_random)
