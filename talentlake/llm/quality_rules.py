"""Text quality from rules that vote, weighed by how reliable each one proves to be.

No single rule decides.  Each votes for good or bad text or abstains, expectation-maximisation
estimates from all votes how often each rule is right about good and about bad texts, and a text
is kept by its posterior probability of being good.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.session import materialize

from .expressions import let, words_of

WINDOW = 5
#: Texts with fewer words, or with a larger percentage of words in repeated windows, always fail.
LEAST_WORDS, MOST_REPEATED = 10, 20


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur more than once in the text, the first occurrence included."""
    last = F.size(words) - WINDOW

    def repeated(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            return F.array_sort(F.transform(F.filter(pairs, lambda p, k: (
                (F.get(pairs, k - 1)["h"] == p["h"]) | (F.get(pairs, k + 1)["h"] == p["h"]))), lambda p: p["i"]))

        def covered(at: Column) -> Column:
            return F.aggregate(F.transform(at, lambda p, k: F.least(
                F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(let(ordered, starts), covered))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            *(F.get(hashes, i + k) for k in range(WINDOW))))

    return F.when(last < 1, 0).otherwise(
        let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), repeated))


def text_statistics(text: Column | str) -> Column:
    """Struct of counts over the whole text; null counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_lines`` with a word, ``n_dup_lines`` equal to an earlier one, ``n_repeat_words`` in windows
    of five words that recur, ``n_capitals`` and ``n_loud`` (marks that follow a mark),
    ``n_letters`` (and digits), ``n_bare`` (words without either) and ``n_stutters`` (words equal to
    the one before).
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))

    def only(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    def counts(words: Column) -> Column:
        return let(lines, lambda own: F.struct(
            F.size(words).cast("long").alias("n_words"), only("[ \\t-\\r]+").alias("word_chars"),
            only("[^#*$%&|<>]+").alias("n_symbols"), F.size(own).cast("long").alias("n_lines"),
            (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            only("\\P{Lu}+").alias("n_capitals"), only("(?<![!?.,;:])[!?.,;:]|[^!?.,;:]+").alias("n_loud"),
            only("[^\\p{L}\\p{N}]+").alias("n_letters"),
            F.size(F.filter(words, lambda w: ~w.rlike("[\\p{L}\\p{N}]"))).cast("long").alias("n_bare"),
            F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))).cast("long").alias("n_stutters")))

    return let(words_of(text), counts)


def fails_outright(stats: Column) -> Column:
    """Too short, or too much of it repeated."""
    return (stats["n_words"] < LEAST_WORDS) | (100 * stats["n_repeat_words"] > MOST_REPEATED * stats["n_words"])


def rule_votes(stats: Column) -> dict[str, Column]:
    """Votes by rule: 1 for good text, 0 for bad, null to abstain."""
    def vote(value: Column, good_to: float, bad_from: float) -> Column:
        return F.when(value <= good_to, 1).when(value >= bad_from, 0)

    words, chars = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["word_chars"], F.lit(1))
    length = stats["word_chars"] / words
    return {
        "symbols": vote(stats["n_symbols"] / words, 0.05, 0.2),
        "capitals": vote(stats["n_capitals"] / chars, 0.2, 0.5),
        "loud_marks": vote(stats["n_loud"] / words, 0.05, 0.3),
        "repeated_words": vote(stats["n_repeat_words"] / words, 0.1, 0.3),
        "repeated_lines": vote(stats["n_dup_lines"] / F.greatest(stats["n_lines"], F.lit(1)), 0.3, 0.6),
        "letters": vote(1 - stats["n_letters"] / chars, 0.08, 0.12),
        "bare_words": vote(stats["n_bare"] / words, 0.05, 0.2),
        "stutters": vote(stats["n_stutters"] / words, 0.1, 0.3),
        "word_length": F.when(length.between(3, 12), 1).when(~length.between(2, 20), 0),
        "brevity": F.when(stats["n_words"] >= 20, 1).when(stats["n_words"] < 5, 0),
    }


@dataclass(frozen=True)
class RuleModel:
    """Share of good texts, and per rule how often its votes are right on good and on bad texts."""

    good_share: float
    right_on_good: dict[str, float]
    right_on_bad: dict[str, float]

    def probability(self, votes: dict[str, Column]) -> Column:
        """Posterior probability that a text with these votes is good."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for name, vote in votes.items():
            good, bad = self.right_on_good[name], self.right_on_bad[name]
            odds += F.when(vote == 1, math.log(good / (1 - bad))).when(vote == 0, math.log((1 - good) / bad)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rules(votes: DataFrame, passes: int = 50, tolerance: float = 1e-4) -> RuleModel:
    """Estimate a model from a table with one vote column per rule and one row per text.

    Equal combinations of votes are counted first, so each pass reads a table whose size depends on
    the number of rules alone.  Rules start out as seldom wrong about good texts and as noticing a
    part of the bad ones, since bad texts differ in what is wrong with them.  Estimates carry one
    imagined vote of each kind, which settles rules that never vote.
    """
    names = votes.columns
    patterns = materialize(votes.groupBy(*names).agg(F.count("*").alias("texts")))
    model = RuleModel(0.8, dict.fromkeys(names, 0.99), dict.fromkeys(names, 0.3))
    for _ in range(passes):
        good = model.probability({name: F.col(f"`{name}`") for name in names}) * F.col("texts")
        bad = F.col("texts") - good
        sums = [F.sum(good), F.sum(bad)]
        for name in names:
            vote = F.col(f"`{name}`")
            sums += [F.sum(F.when(vote == 1, good)), F.sum(F.when(vote.isNotNull(), good)),
                     F.sum(F.when(vote == 0, bad)), F.sum(F.when(vote.isNotNull(), bad))]
        total = [value or 0.0 for value in patterns.agg(*(s.alias(str(i)) for i, s in enumerate(sums))).first()]
        rates = {name: ((total[i] + 1) / (total[i + 1] + 2), (total[i + 2] + 1) / (total[i + 3] + 2))
                 for name, i in zip(names, range(2, len(total), 4))}
        new = RuleModel((total[0] + 1) / (total[0] + total[1] + 2), {n: r[0] for n, r in rates.items()},
                        {n: r[1] for n, r in rates.items()})
        moved = max(abs(new.good_share - model.good_share), *(
            abs(a[n] - b[n]) for a, b in ((new.right_on_good, model.right_on_good),
                                          (new.right_on_bad, model.right_on_bad)) for n in names))
        model = new
        if moved < tolerance:
            break
    return model


def _verdict(stats: Column, model: RuleModel, least: float) -> Column:
    return ~fails_outright(stats) & (model.probability(rule_votes(stats)) >= least)


def judge_quality(statistics: DataFrame, column: str = "stats", least: float = 0.5) -> Column:
    """Whether a text is kept, for rows of ``statistics``; the model is fitted to all of them but blank texts,
    which are never kept."""
    votes = rule_votes(F.col(column))
    model = fit_rules(statistics.where(F.col(column)["n_words"] > 0).select(*(v.alias(n) for n, v in votes.items())))
    return _verdict(F.col(column), model, least)


def keep_good_texts(documents: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """``documents`` whose text is probably good, with the same columns.

    Null, empty and blank texts go.  Statistics are computed once to fit the model and again to
    filter, which spares writing the texts.
    """
    def votes(stats: Column) -> Column:
        return F.struct((stats["n_words"] > 0).alias("_filled"), *(v.alias(n) for n, v in rule_votes(stats).items()))

    # Named by let, and as a generator's columns, statistics aren't repeated for each rule.
    voted = documents.select(F.inline(F.array(let(text_statistics(text), votes))))
    model = fit_rules(voted.where("_filled").drop("_filled"))
    return documents.where(let(text_statistics(text), lambda stats: _verdict(stats, model, least)))
