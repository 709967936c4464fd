"""Phrase lists against a count of every phrase, settled early or late."""

import random
import re
from collections import Counter

import pytest

from encore.llm import collocations, queries
from tests.conftest import data_folder

LOWER = {i: i + 32 for i in range(65, 91)}


def ranked(rows, limit, min_count, longest, percent=100):
    counts, totals = {}, Counter()
    for language, text in rows:
        language = language or "und"
        f = counts.setdefault(language, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[language] += len(words)
            f.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for language, f in counts.items():
        phrases = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= percent * f[p[i:i + k]]}
        best = []
        for p, a in phrases.items():
            cuts = [(1000 * a * totals[language] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in inside:
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for place, (score, a, phrase, left, right) in enumerate(sorted(best)[:limit]):
            out.append((language, place + 1, phrase.decode(), -a, left, right, totals[language], -score))
    return sorted(out, key=str)


def texts(seed, n=300):
    """Made-up texts: some fixed phrases among random words of very unequal frequency."""
    rng = random.Random(seed)
    fixed = [[f"p{i}{c}" for c in "abcdef"[:rng.randint(2, 6)]] for i in range(60)]
    for i in range(n):
        words = []
        while len(words) < 60:
            words += rng.choice(fixed) if rng.random() < 0.2 else [f"W{int(rng.paretovariate(0.7))}" + rng.choice(["", "", ",", "\n"])]
        yield rng.choice(["en", "fr", None]), "  ".join(words)


@pytest.mark.parametrize("limit, opened, percent", [(2000, 8, 100), (10, 8, 100), (10, 1, 100), (40, 1, 60)])
def test_lists_equal_brute_force(spark, monkeypatch, limit, opened, percent):
    # Few open parts at first, so that some languages take several turns.
    monkeypatch.setattr(collocations, "OPENED", opened)
    monkeypatch.setattr(collocations, "OPEN_GROWTH", 3)
    rows = list(texts(limit + opened))
    rows += rows[:30] + [("en", None), ("xx", ""), ("en", "p1a p1b " * 3000), (None, ".,;"), ("de", "Ende\tgut, Ende gut " * 9)]
    docs = spark.createDataFrame(rows, "language string, text string")
    got = collocations.collocations(docs, limit=limit, min_count=4, longest=5, absorb_percent=percent)
    assert sorted(map(tuple, got.collect()), key=str) == ranked(rows, limit, 4, 5, percent)


def test_early_end_skips_frequent_beginnings(spark, monkeypatch):
    counted = []
    count = collocations.phrase_counts
    monkeypatch.setattr(collocations, "phrase_counts", lambda *a: counted.append(count(*a)) or counted[-1])
    monkeypatch.setattr(collocations, "OPENED", 2)
    rows = [("en", " ".join(f"r{i % 50} s{i % 50} the of the of the of" for i in range(1000)))]
    docs = spark.createDataFrame(rows, "language string, text string")
    got = collocations.collocations(docs, limit=5, min_count=4, longest=2)
    assert sorted(map(tuple, got.collect()), key=str) == ranked(rows, 5, 4, 2)
    assert len(counted) == 2 and "the of" not in {r.phrase for r in counted[1].collect()}


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "once only"), (None, None)], "language string, text string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    f = 3_000_000_000
    counts = spark.createDataFrame([("en", "a", 1, f), ("en", "b", 1, f + 1), ("en", "a b", 2, f - 1)],
                                   "language string, phrase string, k int, f long")
    totals = spark.createDataFrame([("en", 10 ** 13 + 7)], "language string, n long")
    row = collocations.scored(counts, totals, 1000).first()
    assert row.score == 1000 * (f - 1) * (10 ** 13 + 7) // (f * (f + 1))


def test_query_names_missing_languages(spark):
    got = queries.phrase_collocations(spark, data_folder("odd"))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and got.where("lang is null").count() == 0
