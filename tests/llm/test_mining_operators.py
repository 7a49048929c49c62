"""Vector search, spelling variants and collocations against brute force."""

import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from talentlake.llm import collocations, product_search, spelling


def plain_products(rows, asks, k):
    """Best scores by comparing all pairs."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in whole:
        if asks(q):
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out |= {(q, place, i, -s) for place, (s, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("block", [8, 4096])
def test_products_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(product_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(product_search, "PASS_QUERIES", 20)
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) * rng.choice((0.1, 1, 3)) for _ in range(12)]) for i in range(400)]
    rows += [(400 + i, list(rows[7][1])) for i in range(60)]  # equal vectors tie
    rows += [(900, None), (905, []), (910, [1.0, None]), (915, [float("nan")] * 12), (920, [float("inf")] + [0.0] * 11),
             (925, [2.0]), (930, [0.0] * 12)]
    table = spark.createDataFrame([(i, v, "x", 1.0) for i, v in rows],
                                  "vec_id long, embedding array<float>, id string, length double")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    found = product_search.top_products(table, table.vec_id % 5 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_products(rows, lambda i: i % 5 == 0, 5)


def test_products_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [-1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in product_search.top_products(table, table.vec_id == 0).collect()] == [(0, 1, 1, -65536)]
    assert product_search.top_products(table.where("vec_id > 5"), table.vec_id == 0).collect() == []


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_forms(counts, ratio=5):
    forms, out = {}, {}
    for w in counts:
        close = sorted((-counts[v], v) for v in counts if near(w, v))
        forms[w] = close[0][1] if close and -close[0][0] >= ratio * counts[w] else None
        out[w] = [forms[w], w, counts[w], len(close), -close[0][0] if forms[w] else None]
    for w in counts:
        while forms[out[w][1]]:
            out[w][1] = forms[out[w][1]]
    return {(w, *v) for w, v in out.items()}


@pytest.mark.parametrize("stride", [1, 3])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, stride):
    monkeypatch.setattr(spelling, "STRIDE", stride)
    rng = random.Random(2)
    words = {"aaaaaa", "aaaaaaa", "aaaaaaaa", "élèves", "éleves", "eleves", "ab" * 20, "ab" * 20 + "a", "ab" * 40, "ab" * 39 + "b",
             "ab" * 20 + "c", "ba" * 20}
    for _ in range(40):
        word = "".join(rng.choices("abcé", k=rng.randint(6, 9)))
        for _ in range(4):
            words.add(word)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(("", "a", "é", "bb")) + word[at + 1:]
    counts = {w: rng.choice((4, 5, 6, 25, 30, 150, 800)) for w in sorted(words)}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)] * 9 + [("", 1)] * 9
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int").repartition(4)).collect()
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert len(found) == len(kept) and {tuple(r) for r in found} == plain_forms(kept)


def test_spelling_variants_of_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def plain_collocations(rows, least, top, longest=5):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    out = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < least or any(
                n >= a and k[0] == lang and len(k[1]) == len(phrase) + 1 and phrase in (k[1][1:], k[1][:-1])
                for k, n in counts.items() if n >= least):
            continue
        n = totals[lang]
        score, _, left, right = min(
            (1000 * a * n // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k, counts[lang, phrase[:k]],
             counts[lang, phrase[k:]]) for k in range(1, len(phrase)))
        out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right, n))
    return {(lang, place, p.decode(), -a, left, right, n, -s)
            for lang, found in out.items() for place, (s, a, p, left, right, n) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_collocations_equal_brute_force(spark, monkeypatch, share):
    monkeypatch.setattr(collocations, "COUNTED_BYTES", 2000)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(12)] + ["É a", "New", "york", "Ünï", "a\x00b"]
    rows = [(None, "en"), ("", None), (" \t", "en"), (".,;", "de"), ("one", "de")]
    for _ in range(300):
        text = []
        for _ in range(rng.randint(1, 40)):
            text += ["new", "York", "City", "hall"][:rng.choice((2, 3, 4))] if rng.random() < 0.1 else [rng.choice(words)]
            text.append(rng.choice((" ", " ", " ", "\t ", ", ", ".", "\n")))
        rows.append(("".join(w if w[-1:] in " \t,.\n" else w + " " for w in text), rng.choice(("en", "en", "de", None))))
    rows += [("to be or not to be that is", "en")] * 30
    table = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, phrase string, count int")
    found = collocations.collocations(table.repartition(3), least=6, top=150, share=share).collect()
    assert {tuple(r) for r in found} == plain_collocations(rows, 6, 150) and len(found) > 100


@pytest.mark.parametrize("kept, times", [(1 << 25, 1), (0, 20)])
def test_tasks_hand_on_each_phrase_once(spark, monkeypatch, kept, times):
    """However much text a task reads, unless it has to make room."""
    monkeypatch.setattr(collocations, "COUNTED_BYTES", 10)
    monkeypatch.setattr(collocations, "KEPT_BYTES", kept)
    everything = spark.sparkContext.broadcast(zlib.compress(b"\xff" * (1 << (collocations.BITMAP_BITS - 3))))
    texts = pa.RecordBatch.from_pydict({"lang": ["en"] * 20, "text": ["New York city"] * 20})
    rows = [r for b in collocations._count_phrases(everything, everything, 2)(iter([texts])) for r in b.to_pylist() if r["phrase"]]
    phrases = ["city", "new", "new york", "york", "york city"]
    assert sorted((r["phrase"], r["count"]) for r in rows) == [(p, 20 // times) for p in phrases for _ in range(times)]


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
