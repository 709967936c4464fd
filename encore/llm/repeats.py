"""Removal of passages that occur earlier in the corpus.

A byte goes if it lies in a string of `length` bytes that also starts earlier:
in a document with a smaller id, or further up in the same one. The first
occurrence stays.

In terms of suffixes: the longest previous factor at a position is the longest
string from there that also starts at a smaller position. When suffixes are put
in an order that keeps equal beginnings together, with positions ascending
among them, the previous smaller position of a suffix is its neighbour, and the
question whether the factor has `length` bytes is whether their beginnings are
equal. The suffixes of a large corpus don't fit the shuffle, so this is done in
three steps, all exact:

1. *Sampled suffixes.* Of each `length` bytes the 24 bytes with the smallest
   hash are the anchor. Successive strings with one anchor form a stretch, which
   is ordered as one suffix. Equal stretches are repeats as a whole. A string
   outside of them can repeat only if its anchor occurs in another stretch too,
   and these few are left for the next step.
2. *Groups of eight.* Strings of the remaining stretches whose starts lie
   equally far from the anchor, to eight bytes, are ordered together. They can
   repeat only if the bytes that all eight have in common do.
3. *Single suffixes.* Every string of the groups that are still open is ordered
   by itself.

Equal beginnings are recognised by two 64-bit hashes. What repeats within the
text that a task holds is settled there, and anchors with many different
surroundings are dealt out by these surroundings; so a passage that a third of
all documents share sends few rows to any one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.arrow_rows import with_computed
from encore.llm.flat import U64, SpanHasher, mix, pieces, signed
from encore.sources.scratch import stored

GRAM = 24
#: Room for the place of an anchor beside the upper bits of its hash.
PLACE = U64((1 << 28) - 1)
#: Suffixes that a task compares before it passes them on.
GATHERED = 600_000
PIECE = 1 << 20
GROUP = 8
FIRST, SURE, REPEATED, MARK = 0, 1, 2, 3
SUFFIXES = "bucket long, prefix long, doc long, text_hash int, start int, n int, state int"
#: The state has the distance from the first start to the anchor in its upper bits.
STATES = 4
NAMES = ["bucket", "prefix", "doc", "text_hash", "start", "n", "state"]


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int, grams: SpanHasher,
               whole: SpanHasher) -> tuple[np.ndarray, ...]:
    """(text, start in the text, number of strings, distance to the anchor,
    anchor hash, hash) of the stretches of strings of `length` bytes with one anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none.view(U64), none.view(U64)
    hashed = grams.load(data).windows(GRAM)
    least, width, wanted = hashed & ~PLACE | np.arange(len(hashed), dtype=U64), 1, length - GRAM + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    n = len(data) - length + 1
    least = np.minimum(least[:n], least[wanted - width:wanted - width + n])
    valid = np.zeros(n + 1, bool)
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    change = np.zeros(len(data) + 2, np.int8)
    np.add.at(change, offsets[:-1], 1)
    np.add.at(change, ends, -1)
    valid[:n] = np.cumsum(change[:n]) > 0
    differs = np.ones(n + 1, bool)
    differs[1:n] = least[1:] != least[:-1]
    inside = valid[:n] & np.concatenate([[False], valid[:n - 1]])
    starts = np.flatnonzero(valid[:n] & (differs[:n] | ~inside))
    lasts = np.flatnonzero(valid[:n] & (differs[1:] | ~valid[1:]))
    text = np.searchsorted(offsets, starts, "right") - 1
    anchor = (least[starts] & PLACE).astype(np.int64)
    return text, starts - offsets[text], lasts - starts + 1, anchor - starts, hashed[anchor], whole.load(data).spans(starts, lasts + length)


def _merged(place: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of strings that follow each other in one text: (index of the first, number of strings)."""
    order = np.lexsort((start, place))
    place, start, end = place[order], start[order], (start + n)[order]
    fresh = np.concatenate([[True], (place[1:] != place[:-1]) | (start[1:] > end[:-1])]) if len(place) else np.zeros(0, bool)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(place)) - 1
    return order[first], end[last] - start[first] if len(first) else np.zeros(0, np.int64)


def _settled(docs: np.ndarray, hashes: np.ndarray, text: np.ndarray, start: np.ndarray, n: np.ndarray,
             anchor: np.ndarray, bucket: np.ndarray, prefix: np.ndarray, split: bool) -> pa.RecordBatch:
    """Suffixes of a task, each beginning once: later ones are marked as
    repeated and joined to runs. With `split`, anchors with several different
    surroundings here are dealt out by these, and a mark is left in their bucket."""
    by_doc = np.lexsort((hashes, docs))
    fresh = np.ones(len(docs), bool)
    fresh[1:] = (np.diff(docs[by_doc]) != 0) | (np.diff(hashes[by_doc]) != 0)
    # Rows with the same id and text share a rank, so that their equal places stand next to each other.
    rank = np.empty(len(docs), np.int64)
    rank[by_doc] = np.cumsum(fresh)
    key = mix(bucket) + prefix * U64(0x9E3779B97F4A7C15)
    order = np.lexsort((rank[text] << 32 | start, key))
    later = np.zeros(len(key), bool)
    later[order[1:]] = key[order[1:]] == key[order[:-1]]
    # Rows with the same id and text are one document, whose places repeat without being later.
    same = np.zeros(len(key), bool)
    a, b = order[1:], order[:-1]
    same[a] = (docs[text[a]] == docs[text[b]]) & (hashes[text[a]] == hashes[text[b]]) & (start[a] == start[b])
    kept = np.flatnonzero(~later)
    gone = np.flatnonzero(later & ~same)
    first, runs = _merged(text[gone], start[gone], n[gone])
    gone = gone[first]
    state = np.zeros(len(kept), np.int32)
    target = bucket[kept].copy()
    marks = np.zeros(0, U64)
    if split:
        by = np.argsort(target, kind="stable")
        twin = np.zeros(len(kept), bool)
        equal = target[by[1:]] == target[by[:-1]]
        twin[by[1:][equal]] = twin[by[:-1][equal]] = True
        marks = np.unique(target[twin])
        state[twin], target[twin] = SURE, prefix[kept][twin]
    rows = np.concatenate([kept, gone])
    none = np.zeros(len(marks), np.int64)
    columns = [
        np.concatenate([signed(target), signed(key[gone]), signed(marks)]),
        np.concatenate([signed(prefix[rows]), none]),
        np.concatenate([docs[text[rows]], none]),
        np.concatenate([hashes[text[rows]], none]).astype(np.int32),
        np.concatenate([start[rows], none]).astype(np.int32),
        np.concatenate([n[kept], runs, none]).astype(np.int32),
        np.concatenate([state + STATES * anchor[kept], np.full(len(gone), REPEATED), np.full(len(marks), MARK)]).astype(
            np.int32),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], NAMES)


def _gathered(batches: Iterator[pa.RecordBatch], find: Callable, split: bool) -> Iterator[pa.RecordBatch]:
    """Run `find` over pieces of text and settle what it returns, many pieces at a time."""
    docs, hashes, found, size, texts = [], [], [], 0, 0
    for batch, data, offsets in pieces(batches, "text", PIECE):
        text, *rest = find(batch, data, offsets)
        docs.append(batch.column(0).to_numpy())
        hashes.append(batch.column(1).to_numpy())
        found.append((text + texts, *rest))
        size, texts = size + len(text), texts + len(batch)
        if size > GATHERED:
            yield _settled(np.concatenate(docs), np.concatenate(hashes), *map(np.concatenate, zip(*found)), split)
            docs, hashes, found, size, texts = [], [], [], 0, 0
    if size:
        yield _settled(np.concatenate(docs), np.concatenate(hashes), *map(np.concatenate, zip(*found)), split)


def _stretch_suffixes(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, whole = SpanHasher(0), SpanHasher(1)
        yield from _gathered(batches, lambda _, data, at: _stretches(data, at, length, grams, whole), True)

    return docs.mapInArrow(run, SUFFIXES)


def _string_suffixes(docs: DataFrame, length: int, group: int) -> DataFrame:
    """The strings in the stretches (start, n, anchor) listed in the column
    `open`, in groups of up to `group`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = SpanHasher(0), SpanHasher(1)

        def find(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
            stretches = batch.column(batch.schema.get_field_index("open"))
            text = np.repeat(np.arange(len(batch)), np.diff(stretches.offsets.to_numpy()))
            start, n, anchor = (stretches.flatten().field(i).to_numpy().astype(np.int64) for i in range(3))
            each = np.repeat(np.arange(len(n)), n)
            step = np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
            number = (anchor[each] - step) // group
            fresh = np.ones(len(each), bool)
            fresh[1:] = (each[1:] != each[:-1]) | (number[1:] != number[:-1])
            first = np.flatnonzero(fresh)
            size = np.diff(np.append(first, len(each)))
            each, step, number = each[first], step[first], number[first]
            text, start = text[each], start[each] + step
            at = start + offsets[text]
            # What all strings of a full group share, whether or not all of them are here.
            common = at - step + anchor[each] - group * number
            shared = one.load(data).spans(common, common + length - group + 1)
            return text, start, size, np.zeros(len(at), np.int64), shared, two.load(data).spans(at, at + size - 1 + length)

        yield from _gathered(batches, find, group > 1)

    return docs.mapInArrow(run, SUFFIXES)


def _neighbours(suffixes: DataFrame) -> DataFrame:
    """(doc, text_hash, start, n, anchor, repeated): suffixes whose beginning a smaller
    position has too, and those for which this is open because another suffix
    with their anchor begins differently. The rest is left out."""
    ordered = suffixes.repartition("bucket").sortWithinPartitions("bucket", "prefix", "doc", "text_hash", "start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, head, twin = None, None, False
        for batch in batches:
            if not len(batch):
                continue
            rows = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(7)])
            rows = np.concatenate([rows, rows[6:] // STATES])
            rows[6] %= STATES
            before = np.concatenate([rows[:, :1] if last is None else last, rows[:, :-1]], axis=1)
            new = (rows[:2] != before[:2]).any(axis=0)
            new[0] |= last is None
            elsewhere = (rows[2:5] != before[2:5]).any(axis=0)
            repeated = (~new & elsewhere & (rows[6] <= SURE)) | (rows[6] == REPEATED)
            yield _answer(rows[:, repeated], True)
            last = rows[:, -1:]
            # Whether a first suffix shares its anchor shows once the next different one is known.
            heads = rows[:, new]
            if head is not None:
                heads = np.concatenate([head, heads], axis=1)
            close = heads[0, 1:] == heads[0, :-1]
            twins = np.concatenate([[twin], close]) | np.concatenate([close, [False]])
            still = (heads[6] == SURE) | ((heads[6] == FIRST) & twins)
            yield _answer(heads[:, :-1][:, still[:-1]], False)
            head, twin = heads[:, -1:], twins[-1]
        if head is not None:
            yield _answer(head[:, (head[6] == SURE) | ((head[6] == FIRST) & twin)], False)

    return ordered.mapInArrow(run, "doc long, text_hash int, start int, n int, anchor int, repeated boolean")


def _answer(rows: np.ndarray, repeated: bool) -> pa.RecordBatch:
    out = [pa.array(rows[2]), *(pa.array(rows[i].astype(np.int32)) for i in (3, 4, 5, 7))]
    return pa.RecordBatch.from_arrays([*out, pa.array(np.full(rows.shape[1], repeated))],
                                      ["doc", "text_hash", "start", "n", "anchor", "repeated"])


def _listed(suffixes: DataFrame, name: str) -> DataFrame:
    return suffixes.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "n", "anchor")).alias(name))


def _covered(runs: list[dict], length: int) -> list[tuple[int, int]]:
    """The bytes covered by runs of strings, as maximal spans."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["start"] + r["n"] - 1 + length) for r in runs or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def with_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id") -> DataFrame:
    """`docs` with `repeats`, the maximal spans of bytes of each text that lie
    in a string of `length` (48 or more) bytes that also starts earlier, and
    `kept`, the bytes outside of them.

    Texts are taken whole, as UTF-8; null texts count as empty. Null ids come
    first, equal ids are ordered by a hash of the text, and rows with the same
    id and text are one document. Existing columns of these names are replaced.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    doc = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("doc")
    text_hash = F.hash("text").alias("text_hash")
    texts = docs.select(doc, text_hash, "text")
    stretches = stored(_neighbours(_stretch_suffixes(texts, length)), "stretches")
    found, repeated = stretches, stretches.where("repeated")
    for group in (GROUP, 1):
        unsure = texts.join(_listed(found.where(~F.col("repeated")), "open"), ["doc", "text_hash"])
        found = stored(_neighbours(_string_suffixes(unsure, length, group)), "strings")
        repeated = repeated.unionByName(found.where("repeated"))
    runs = _listed(repeated, "_runs")

    def start() -> Callable[[pa.RecordBatch], list]:
        def cut(batch: pa.RecordBatch) -> list:
            text, found = (batch.column(batch.schema.get_field_index(c)) for c in ("text", "_runs"))
            spans, kept = [], []
            for t, r in zip(text, found):
                raw = (t.as_py() or "").encode()
                own = _covered(r.as_py(), length)
                edges = [0, *(x for span in own for x in span), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in own])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            return [pa.array(spans, kind), pa.array(kept, pa.binary())]

        return cut

    keyed = docs.drop("repeats", "kept").withColumns({"_doc": doc, "_hash": text_hash})
    runs = runs.withColumnsRenamed({"doc": "_doc", "text_hash": "_hash"})
    joined = keyed.join(runs, ["_doc", "_hash"], "left").drop("_doc", "_hash")
    return with_computed(joined, "repeats array<struct<start:int,end:int>>, kept binary", start).drop("_runs")
