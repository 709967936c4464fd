"""Near words and their leaders against all pairs compared one by one."""

import random

from pyspark.sql import functions as F

from encore.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def grouped(n, ratio=10):
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(((-n[x], x) for x in near[w]), default=None)
        if best and -best[0] >= ratio * n[w]:
            form[w] = best[1]
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return rows


def found(spark, n, **settings):
    words = spark.createDataFrame(list(n.items()), "word string, n long")
    return {tuple(r) for r in spelling.spelling_variants(words, **settings).collect()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    # Few letters, so that words are near in many ways and edits lie in rows of equal letters.
    n = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 8))): int(10 ** rng.uniform(0, 4)) for _ in range(900)}
    want = grouped(n)
    assert found(spark, n) == want and any(r[1] != r[2] and r[1] for r in want)
    assert found(spark, n, ratio=2) == grouped(n, 2)


def test_long_words_ties_and_chains(spark):
    long = "q" * 5000
    n = {long: 1, long + "q": 10, long + "qq": 100, long + "qqq": 1000, "cater": 50, "later": 50, "water": 5, "w": 3, "": 40}
    assert found(spark, n) == grouped(n)
    assert dict((r[0], r[2]) for r in found(spark, n))[long] == long + "qqq"


def test_nulls_and_empty_tables(spark):
    words = spark.createDataFrame([(None, 5), ("word", 7)], "word string, n long")
    assert [tuple(r) for r in spelling.spelling_variants(words).collect()] == [("word", None, "word", 7, 0, None)]
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_runs_of_letters(spark):
    rows = [(1, "Übung-übUNG x ÀB"), (2, None), (3, ""), (4, "a1bc " + "Z" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("run", F.lit("own"))
    got = sorted(tuple(r) for r in spelling.letter_runs(docs, 2).collect())
    assert got == [(1, "Àb"), (1, "Übung"), (1, "übung"), (4, "bc"), (4, "z" * 3000)]
    words = spelling.letter_runs(docs, 2).select(F.col("run").alias("word"))
    assert sorted(tuple(r) for r in spelling.vocabulary(words.union(words), 5, 2).collect()) == [
        ("z" * 3000, 2), ("Übung", 2), ("übung", 2)]
