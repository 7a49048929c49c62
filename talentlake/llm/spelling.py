"""Groups of words that differ in one letter, as misspellings do.

All words form a trie, kept as a table of edges: a node, which is the beginning of a word, and the next few
letters that follow there.  Every word walks the trie with one edit allowed.  Its walks are rows (word, letters
read, node): first all ways to spend the edit, then one join with the edges for each further stride, which
ends all walks that no word continues.  A walk that reaches the end of its word and of another has found a
neighbour.

Each pair needs to be found from one side only: the edit either drops a letter of the longer word or
replaces a letter by a later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.session import materialize

#: Ends each word in the trie.
END = "\n"
#: Letters read in one step.
STRIDE = 3
#: Words above this length would take many steps.  They are compared where their halves agree.
LONGEST = 40


def _ahead(at: str) -> Column:
    """The letters that a word's walk reads next, its end included."""
    return F.expr(f"substring(concat(word, '{END}'), {at} + 1, {STRIDE})")


def _short_neighbours(words: DataFrame) -> DataFrame:
    own = materialize(
        words.select("word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
        .select("word", "at", F.expr("substring(word, 1, at)").alias("node"), _ahead("at").alias("ahead"),
                F.expr("substring(word, at + 1, 1)").alias("letter"), _ahead("at + 1").alias("after")))
    edges = materialize(own.select("node", "ahead").distinct())
    letters = own.where("letter != ''")
    dropped = letters.select("word", F.col("at") + 1, "node")
    # A replaced letter and the stride after it are read at once: few nodes have both.
    other = letters.select("node", F.col("letter").alias("other"), "after").distinct()
    replaced = letters.join(other, ["node", "after"]).where("other > letter").select(
        "word", F.col("at") + 1 + F.length("after"), F.concat("node", "other", "after"))
    walks, found = materialize(dropped.union(replaced).toDF("word", "at", "node")), []
    arrived = F.col("at") > F.length("word")
    while True:
        # Walks that have arrived wait; the others take a step.
        walks = materialize(
            walks.where(~arrived).withColumn("ahead", _ahead("at")).join(edges, ["node", "ahead"]).select(
                "word", (F.col("at") + F.length("ahead")).alias("at"), F.concat("node", "ahead").alias("node"))
            .union(walks.where(arrived)))
        found.append(walks.where(arrived).select("word", F.rtrim("node", F.lit(END)).alias("near")))
        walks = walks.where(~arrived)
        if walks.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.distinct()


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Neighbours of which one at least is longer than ``LONGEST``.

    One edit leaves the first or the last half of the shorter word as it is.
    """
    def halves(shorter_by: int) -> DataFrame:
        half = F.expr(f"cast((length(word) - {shorter_by}) / 2 as int)")
        return words.select("word", F.length("word").alias("size"), F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.sha2(F.left("word", half), 256).alias("half")),
            F.struct(F.lit(1).alias("side"), F.sha2(F.right("word", half), 256).alias("half")))).alias("key")).select(
                "word", "size", "key.*")

    other = halves(0).withColumnsRenamed({"word": "near", "size": "near_size"})
    pairs = halves(0).join(other, ["side", "half"]).where("size = near_size and word < near").select("word", "near").union(
        halves(1).join(other, ["side", "half"]).where("size = near_size + 1").select("word", "near"))
    return pairs.where(F.greatest(F.length("word"), F.length("near")) > LONGEST).distinct().where(
        F.levenshtein("word", "near", 1) == 1)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of different words that one inserted, deleted or replaced letter turns into
    each other; each pair in one of its two orders.  ``words`` has distinct words without null in ``word``."""
    size = F.length("word")
    return _short_neighbours(words.select("word").where((size <= LONGEST) & (size > 0))).union(
        _long_neighbours(words.select("word").where(size >= LONGEST)))


def spelling_variants(occurrences: DataFrame, word: str = "word", shortest: int = 6, least: int = 5,
                      ratio: int = 5) -> DataFrame:
    """Frequent words, each with the far more frequent word that it looks like a variant of.

    ``occurrences`` has a row for each time that a word occurs; nulls are skipped.  Words with fewer than
    ``shortest`` letters or ``least`` occurrences (``n``) are left out.  ``form`` is the most frequent of a
    word's ``n_near`` near words, the first in code-point order of equal ones, if it occurs at least ``ratio``
    times as often (``form_n``), else null.  ``root`` is where forms lead to in the end, the word itself if it
    has none.
    """
    def at_least(column: Column, bound: int) -> Column:
        return column >= F.lit(bound)

    counts = materialize(occurrences.select(F.col(word).alias("word")).where(at_least(F.length("word"), shortest))
                         .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(at_least(F.col("n"), least)))
    pairs = materialize(near_words(counts))
    both = pairs.union(pairs.select("near", "word"))
    best = (both.join(counts.toDF("near", "near_n"), "near").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("top")))
    form = F.col("form_n") >= ratio * F.col("n")
    words = materialize(
        counts.join(best, "word", "left").withColumn("form_n", -F.col("top.col1"))
        .select("word", F.when(form, F.col("top.near")).alias("form"), "n",
                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(form, F.col("form_n")).alias("form_n")))
    # Each round doubles how many forms a word has followed; counts grow along the way, so there are no circles.
    leads = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = leads.toDF("root", "next")
        if leads.join(onward, "root", "left_semi").isEmpty():
            break
        leads = materialize(leads.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return words.join(leads, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
