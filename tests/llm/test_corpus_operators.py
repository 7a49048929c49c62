"""Operators that compare documents with each other, a benchmark or the whole corpus."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from talentlake.llm import decontamination, jaccard_join, quality_rules, surrogates
from talentlake.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def plain_components(texts):
    """Smallest linked id of each text, by comparing all pairs."""
    sets = {}
    for i, text in enumerate(texts, 1):
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def varied_texts():
    """Unrelated texts, chains of edited copies around the threshold, and texts that share a passage."""
    rng = random.Random(3)
    shared = " ".join(rng.choices(WORDS, k=40))
    texts = [None, "", " \n", "One", "one", "a b c d", "A  b c\td", "a b c d e"]
    for size in (6, 12, 30, 80, 300):
        for _ in range(3):
            words = rng.choices(WORDS, k=size)
            for step in range(8):
                texts.append(" ".join(words))
                for _ in range(max(1, size // 60)):
                    words[rng.randrange(size)] = rng.choice(WORDS)
    texts += [f"{shared} {' '.join(rng.choices(WORDS, k=30))}" for _ in range(40)]
    return texts


def test_similar_documents_equal_all_pairs(documents):
    texts = varied_texts()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(documents(*texts)).collect()}
    assert found == plain_components(texts)


def test_large_groups_are_compared_in_full(documents):
    """Near copies of one text, some of which link only through others, beside texts that mostly quote it."""
    rng = random.Random(5)
    first = rng.choices(WORDS, k=60)
    texts = []
    for edits in (1, 1, 2, 3, 4, 5) * 12:
        words = list(first)
        for _ in range(edits):
            words[rng.randrange(60)] = rng.choice(WORDS)
        texts.append(" ".join(words))
    texts += [" ".join(first[:50] + rng.choices(WORDS, k=rng.randint(8, 20))) for _ in range(60)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(documents(*texts)).collect()}
    assert found == plain_components(texts)


def test_linked_sets_share_an_entry():
    rng = np.random.default_rng(5)
    for size in (*range(1, 40), 100, 1000):
        for _ in range(30):
            union = rng.integers(0, 2**63, size, np.uint64) * np.uint64(2)
            lost = rng.permutation(size)[:size // 4]
            cut = rng.integers(0, len(lost) + 1)
            a, b = (np.sort(np.delete(union, part)) for part in (lost[:cut], lost[cut:]))
            common = np.sort(rng.choice(union, size // 3, replace=False))
            for known in (common[:0], common):
                assert len(np.intersect1d(jaccard_join.index_entries(a, known)[0], jaccard_join.index_entries(b, known)[0]))
            assert jaccard_join.fewest_differences(
                jaccard_join.parity_sketch(a), jaccard_join.parity_sketch(b)) <= len(lost)


def test_one_of_each_group_stays_with_its_columns(documents):
    texts = documents("a b c d e f", "A b c d e f", None, "", "other")
    kept = jaccard_join.keep_one_of_each(texts)
    assert kept.columns == texts.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert jaccard_join.similar_documents(texts.where("false")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (2, 1)]
    found = {r.u: r.v for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {i: 100 for i in range(101, 140)}


def test_benchmark_windows(spark, documents):
    item = " ".join(f"q{i}" for i in range(14))
    benchmark = spark.createDataFrame([(10, item), (9, item), (8, "Short item"), (7, "?!"), (6, None), (None, "no id")],
                                      "item_id long, text string")
    texts = documents(None, "", "é. " + item.upper().replace(" ", ", ", 3) + " end", " ".join(item.split()[:9]), "a short, item short item", "no id")
    for options in ({}, {"block_chars": 10}):
        found = {r.doc_id: r.c for r in decontamination.find_contamination(texts, benchmark, result="c", **options).collect()}
        assert [(found[i].n_words, found[i].n_hit, found[i].item_ids) for i in range(1, 7)] == [
            (0, 0, []), (0, 0, []), (16, 14, ["10", "9"]), (9, 0, []), (5, 4, ["8"]), (2, 2, [])]
        assert [(s.start, s.end) for s in found[5].spans] == [(2, 24)]
    kept = decontamination.remove_contaminated(texts, benchmark)
    assert kept.columns == texts.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    cut = {r.doc_id: r.text for r in decontamination.remove_contaminated(texts, benchmark, unit="span").collect()}
    assert (cut[1], cut[3], cut[5]) == (None, "é.  end", "a ")
    assert decontamination.find_contamination(texts, benchmark.where("false")).where("contamination.n_hit > 0").count() == 0


def test_text_statistics_equal_plain_counts(documents):
    rng = random.Random(1)
    texts = [None, "", " \n ", "one", *(" ".join(rng.choices("a b c d# e| F!! \n".split(" "), k=rng.randrange(60))) for _ in range(60))]
    rows = documents(*texts).select("doc_id", quality_rules.text_statistics("text").alias("s")).collect()
    for row in rows:
        text = texts[row.doc_id - 1] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        assert (row.s.n_words, row.s.word_chars, row.s.n_symbols, row.s.n_dup_lines, row.s.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_rules_keep_prose_and_drop_junk(documents):
    rng = random.Random(2)
    words = ["river", "stone", "walks", "under", "the", "old", "bridge", "and", "sings", "softly"] + [f"{a}{b}ing" for a in "bcdfglmnprst" for b in "aeiou"]
    prose = [" ".join(rng.choices(words, k=40)).capitalize() + "." for _ in range(60)]
    junk = [" ".join(w + "###" for w in rng.choices(words, k=40)) for _ in range(5)] + [
        " | ".join(rng.choices(words, k=40)) for _ in range(5)] + [" ".join(w.upper() + "!!" for w in rng.choices(words, k=40)) for _ in range(5)]
    texts = documents(*prose, *junk, None, "", "too short")
    kept = quality_rules.keep_good_texts(texts)
    assert kept.columns == texts.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(1, 61))
    assert quality_rules.keep_good_texts(texts.where("false")).count() == 0


def test_surrogates_are_consistent_and_distinct(documents):
    # Made-up personal data.
    texts = documents(None, "", "no data 1.2", "Mrs. Anna Novak, ann@corp.org, +1 (988) 555-2485, 10.0.0.7, 4111111111111111.",
                      "Again ann@corp.org; Госпожа Иванова", "Again ann@corp.org; Госпожа Иванова")
    found = surrogates.replace_personal_data(texts, "key")
    assert found.columns == texts.columns
    new = {r.doc_id: r.text for r in found.collect()}
    assert [new[i] for i in (1, 2, 3)] == [None, "", "no data 1.2"]
    match = re.fullmatch(r"Mrs\. ([A-Z][a-z]{2}a) ([A-Z][a-z]{4}), ([a-z]{3}@[a-z]{4}\.org), (\+1 \(\d{3}\) \d{3}-\d{4}), (\d+\.\d+\.\d+\.\d+), (\d{16})\.", new[4])
    assert match and not set(match.groups()) & {"Anna", "Novak", "ann@corp.org", "+1 (988) 555-2485", "10.0.0.7", "4111111111111111"}
    assert re.fullmatch(rf"Again {re.escape(match[3])}; Госпожа [А-Я][а-я]{{5}}а", new[5]) and new[6] == new[5]


def test_parts_of_names_keep_their_surrogates(documents):
    # Made-up people.
    texts = documents("Mrs. Anna Novak met Prof. Dr. J. Smith-Wood. Novak's note: Anna and Wood, not Novakova.", "Dr. Novak left.",
                      "Novak", "Don't Miss The Start of The Show, Mr. O'Brien! O'Brien?", "Herr von Braun; Braun, ann@corp.org")
    new = {r.doc_id: r.text for r in surrogates.replace_personal_data(texts, "key").collect()}
    match = re.fullmatch(r"Mrs\. (\w+a) (\w+) met Prof\. Dr\. J\. (\w+)-(\w+)\. (\w+)'s note: (\w+) and (\w+), not Novakova\.", new[1])
    anna, novak, smith, wood, *again = match.groups()
    assert again == [novak, anna, wood] and not {anna, novak, smith, wood} & {"Anna", "Novak", "Smith", "Wood"}
    assert new[2] == f"Dr. {novak} left." and new[3] == "Novak"
    match = re.fullmatch(r"Don't Miss The Start of The Show, Mr\. (\w'\w+)! (\w'\w+)\?", new[4])
    assert match[1] == match[2] != "O'Brien"
    match = re.fullmatch(r"Herr von (\w+); (\w+), \w+@\w+\.org", new[5])
    assert match[1] == match[2] != "Braun"


def test_colliding_surrogates_are_drawn_again(spark):
    entities = spark.range(10, 90).select(F.col("id").cast("string").alias("entity")).union(spark.createDataFrame([("10",)], "entity string"))
    rows = surrogates.draw_surrogates(entities.where("entity < 45"), "key").collect()
    assert len({r.surrogate for r in rows}) == len(rows) == 35
    assert not {r.surrogate for r in rows} & {r.entity for r in rows}


def test_short_entities_get_surrogates_when_all_of_their_length_are_taken(spark):
    # Made-up names and addresses.
    names = [f"{first}u" for first in "BCDFGHJKLMNPQRSTVWXYZ"]
    rows = surrogates.draw_surrogates(spark.createDataFrame([(e,) for e in [*names, "_@-.com", "+-@_.com"]], "entity string"), "key").collect()
    new = {r.entity: r.surrogate for r in rows}
    assert len(set(new.values())) == len(new) == 23 and not set(new) & set(new.values())
    assert all(re.fullmatch("[A-Z][a-z]+u", new[name]) for name in names)
    assert re.fullmatch(r"[a-z]+_@-\.com", new["_@-.com"])


def test_filter_computes_statistics_once_and_agrees_with_the_verdicts(documents):
    rng = random.Random(8)
    docs = documents(None, "", "few words", *(" ".join(rng.choices(WORDS, k=rng.randint(5, 80))) for _ in range(60)),
                     *(" ".join(["again and again"] * 20 + [f"#{i}"]) for i in range(20)))
    kept = quality_rules.keep_good_texts(docs)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    # As often as the statistics' own expression names its input.
    once = docs.select(quality_rules.text_statistics("text"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") <= once.count("split(")
    stats = docs.select("doc_id", quality_rules.text_statistics("text").alias("stats")).checkpoint()
    expected = {r.doc_id for r in stats.where(quality_rules.judge_quality(stats)).collect()}
    assert {r.doc_id for r in kept.collect()} == expected and 0 < len(expected) < 83
    assert kept.columns == docs.columns
