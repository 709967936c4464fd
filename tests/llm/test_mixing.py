"""Targets by hand and by exact fractions, and mixes that keep to them."""

from collections import Counter
from fractions import Fraction

import pytest

from encore.llm import mixing, queries
from tests.conftest import data_folder


def water_filled(sizes, weights, total, most):
    """Clamp every source that is above, share the rest again, in fractions."""
    clamped = {}
    while True:
        free = [s for s in sizes if s not in clamped]
        left = total - sum(clamped.values())
        level = left / sum(weights[s] for s in free) if free else 0
        above = {s: most * sizes[s] for s in free if weights[s] * level >= most * sizes[s]}
        if not above:
            return clamped | {s: weights[s] * level for s in free}
        clamped |= above


def order(source):
    return source is None, (source or "").encode()


def in_turn(sources, weights):
    return {s: Fraction(weights[i % len(weights)]) for i, s in enumerate(sorted(sources, key=order))}


# The texts of these tests are made up: a word repeated as often as needed.
ROWS = [(i, source, "w " * size) for i, (source, size) in enumerate(
    [("a", 10), ("a", 30), ("b", 400), ("b", 1), ("c", 0), ("é", 77), ("Z", 500), ("Z", 3), (None, 60), (None, 0), ("", 9)])]
ROWS += [(20, "b", None), (7, "Z", "w " * 3), (None, "Z", "w w\tw\n")]


@pytest.mark.parametrize("share", [0.3, 1.5, 1.99, 5.0])
def test_targets_and_words_taken(spark, share):
    docs = spark.createDataFrame(ROWS, "doc_id long, source string, text string")
    found = mixing.mixed(docs.withColumn("size", mixing.word_count()), (5, 2, 1), share).collect()
    sizes = Counter()
    for _, source, text in ROWS:
        sizes[source] += len((text or "").split())
    want = water_filled(sizes, in_turn(sizes, (5, 2, 1)), Fraction(share) * sum(sizes.values()), 2)
    assert len(found) == len(ROWS)
    taken = Counter()
    for row in found:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(float(want[row.source]))
        assert row.whole * row["size"] + row.part <= 2 * row["size"]
        taken[row.source] += row.whole * row["size"] + row.part
    assert all(abs(taken[s] - want[s]) <= 2 for s in sizes)


def test_the_mix_holds_the_texts_as_often_as_planned(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, source string, text string").withColumn("size", mixing.word_count())
    found = mixing.mixed(docs, (5, 2, 1), 1.5)
    planned = Counter()
    for row in found.collect():
        planned[row.doc_id] += row.whole * row["size"] + row.part
    mix = mixing.repeated_texts(found)
    assert mix.columns == docs.columns
    held = Counter()
    for row in mix.collect():
        held[row.doc_id] += len((row.text or "").split())
        assert any(i == row.doc_id and (text or "").startswith(row.text or "") for i, _, text in ROWS)
    assert +held == +planned


def test_repeated_ids_clashing_columns_and_empty_tables(spark):
    # A third of the rows share an id; an own column `target` is replaced, `rest` is kept.
    rows = [(0 if i % 3 else i, "s", 10, "own", i) for i in range(900)] + [(1, "t", 9000, "own", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string, rest long")
    found = mixing.mixed(docs, (1,), 1.3).collect()
    assert sorted(r.rest for r in found) == sorted(r[4] for r in rows)
    taken = Counter()
    for row in found:
        taken[row.source] += row.whole * row["size"] + row.part
    # Rows of one id are rounded alike, each by less than a word.
    assert abs(taken["s"] - 11700) < 600 and abs(taken["t"] - 11700) < 2
    empty = mixing.mixed(docs.limit(0), (1,), 1.3)
    assert empty.count() == 0 and mixing.mixed(docs.withColumn("size", docs["size"] * 0), (1,), 1.3).count() == len(rows)


def test_reruns_of_the_query_agree(spark):
    first, second = (queries.source_mixture(spark, data_folder("odd")) for _ in range(2))
    assert first.columns == ["doc_id", "size", "source_size", "target", "taken"]
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.repartition(3).collect()))
