"""Benchmark passages in documents.

All windows of 13 consecutive words of the benchmark's questions and answers
go into one Aho-Corasick automaton over word numbers, and each document is
scanned once, whatever the number of windows. Word places lead back to
character offsets in the original text.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.arrow_rows import with_computed
from encore.sources.scratch import stored

WINDOW = 13
#: Lower-case letters and digits, and every character beyond ASCII, make words; A-Z count as lower case.
WORD = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FOLD = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i > 127 else 32 for i in range(256))
#: The same words before A-Z are folded.
ITEM_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
FIELDS = "n_words long, hit_words array<struct<first:int,last:int>>, hit_items array<string>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _built(items: list[tuple[str, str]], window: int) -> tuple:
    """(word numbers, automaton) of this Python worker, which keeps the last ones from task to task.

    Tasks bring their own copies of this module, so they are kept outside of it,
    in a module that the worker makes for the purpose.
    """
    kept = sys.modules.setdefault("_kept_automaton", ModuleType("_kept_automaton"))
    if getattr(kept, "source", None) == (items, window):
        return kept.built
    import ahocorasick

    # The old one goes first, so that a worker never holds two.
    kept.source = kept.built = None
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in normal_words(text)]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(tuple(words[i:i + window]), set()).add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for words, names in owners.items():
        automaton.add_word(words, (len(words), names))
    automaton.make_automaton()
    kept.source, kept.built = (items, window), (numbers, automaton if owners else None)
    return kept.built


def _scanner(items: list[tuple[str, str]], window: int) -> Callable[[], Callable]:
    """What a task runs: scans batches with the worker's automaton. Earlier
    findings in a batch are kept and added to."""

    def start() -> Callable[[pa.RecordBatch], list]:
        numbers, automaton = _built(items, window)

        def scan(batch: pa.RecordBatch) -> list:
            at = batch.schema.get_field_index
            before = [batch.column(at(c)) if at(c) >= 0 else None for c in ("hit_words", "hit_items")]
            counts, ranges, names = [], [], []
            for row, text in enumerate(batch.column(at("text"))):
                words = normal_words(text.as_py())
                hits, found = [], set()
                if before[0] is not None:
                    hits = [(x["first"], x["last"]) for x in before[0][row].as_py()]
                    found = set(before[1][row].as_py())
                if automaton:
                    get = numbers.get
                    for end, (length, of) in automaton.iter(tuple([get(w, 0) for w in words])):
                        hits.append((end - length + 1, end + 1))
                        found |= of
                counts.append(len(words))
                ranges.append([{"first": a, "last": b} for a, b in _merged(hits)])
                names.append(sorted(found))
            spans = pa.array(ranges, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
            return [pa.array(counts, pa.int64()), spans, pa.array(names, pa.list_(pa.string()))]

        return scan

    return start


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   automaton_words: int = 100_000) -> DataFrame:
    """`docs` with their number of words, the ranges of words inside an
    occurring benchmark window (last exclusive, merged) and the sorted ids of
    the items found. Existing columns of these names are replaced.

    Items of fewer words are one window; null, empty and wordless ones have
    none. An item without an id is named "". A benchmark of more than
    `automaton_words` words is taken in parts, one pass over the documents for
    each, so that no automaton outgrows a task: a word takes about 1 KB there.
    Long items are cut into pieces that share no window but lose none.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where(
        "text is not null").distinct()
    length = max(1, automaton_words // 10)
    words = F.regexp_extract_all("text", F.lit(ITEM_WORD), F.lit(0))
    last = F.greatest(F.size("words") - window, F.lit(0))
    pieces = items.select("item", words.alias("words")).select("item", "words", F.explode(F.sequence(F.lit(0), last, F.lit(length))).alias("at"))
    pieces = stored(pieces.select("item", F.array_join(F.slice("words", F.col("at") + 1, length + window - 1), " ").alias("text"),
                                  F.least(F.size("words") - F.col("at"), F.lit(length + window - 1)).alias("n")), "benchmark")
    total = pieces.agg(F.sum("n")).first()[0] or 0
    parts = 1 + total // automaton_words
    found = docs.drop("n_words", "hit_words", "hit_items")
    for part in range(parts):
        some = pieces.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).select("item", "text").collect()
        found = with_computed(found, FIELDS, _scanner([tuple(r) for r in some], window))
        if parts > 1:
            found = stored(found, "benchmark-hits")
    return found


def hit_count() -> Column:
    return F.aggregate("hit_words", F.lit(0).cast("long"), lambda a, x: a + x["last"] - x["first"])


def contaminated(share: int = 20) -> Column:
    """Whether at least one in `share` words lies in a benchmark window."""
    return (hit_count() > 0) & (share * hit_count() >= F.col("n_words"))


def _spans(text: str | None, ranges: list) -> list[dict[str, int]]:
    import re

    places = [m.span() for m in re.finditer(WORD.decode(), (text or "").translate(
        {i: i + 32 for i in range(65, 91)}))] if ranges else []
    return [{"start": places[r["first"]][0], "end": places[r["last"] - 1][1]} for r in ranges]


def with_hit_spans(found: DataFrame) -> DataFrame:
    """Results of `benchmark_hits` with `hit_spans`: the same ranges as
    character offsets in the original text (end exclusive)."""

    def start() -> Callable[[pa.RecordBatch], list]:
        def locate(batch: pa.RecordBatch) -> list:
            text, ranges = (batch.column(batch.schema.get_field_index(c)) for c in ("text", "hit_words"))
            spans = [_spans(t.as_py(), r.as_py() or []) for t, r in zip(text, ranges)]
            return [pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]

        return locate

    return with_computed(found, "hit_spans array<struct<start:int,end:int>>", start)
