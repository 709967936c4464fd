"""Word sequences that occur together far more often than chance, per language.

A phrase of 2 to `longest` words scores n * f(phrase) / (f(first part) *
f(rest)), by its weakest cut. As f(phrase) <= f(rest), no phrase that begins
with a part p scores above n / f(p), and likewise at its end. So phrases are
grown best first, from the rarest beginnings and endings, whose bounds are the
highest: only a phrase that continues or precedes an open part, one that occurs
`upto` times or fewer, is counted at all. If a language has enough survivors
above the bound of the parts still closed, its list is settled; if not, more
parts are opened.

Counting takes one pass over the texts for each length. The tasks know the
open parts by bitmaps of a fixed size. A bit set by chance costs time, never
the result, as all counts are summed and compared as strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.arrow_rows import bound_batches
from encore.llm.flat import U64, SpanHasher, mix, pieces
from encore.sources.scratch import stored

#: The standard code for texts of no known language.
UNDETERMINED = "und"
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Bits in each bitmap of open parts; a power of two.
FILTER_BITS = 1 << 25
#: Words opened at first, for each phrase wanted, and the growth of that number.
OPENED, OPEN_GROWTH = 8, 16
EVERYTHING = (1 << 62)


def _slots(hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = hashed & U64(FILTER_BITS - 1)
    return (at >> U64(6)).astype(np.int64), at & U64(63)


def bitmap(phrases: DataFrame) -> np.ndarray:
    """The hashes `h` of some phrases as one bitmap of FILTER_BITS."""
    at = F.col("h").bitwiseAND(F.lit(FILTER_BITS - 1))
    slots = phrases.groupBy(F.shiftright(at, 6).alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(h & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return bits.view(U64)


def _has(bits: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    slot, bit = _slots(hashed)
    return (bits[slot] >> bit) & U64(1) > 0


def _language_hash(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


class Phrases:
    """The words of a slice of texts, and hashes of the phrases at each word."""

    def __init__(self, hasher: SpanHasher, data: np.ndarray, offsets: np.ndarray, languages: pa.Array):
        breaks = np.zeros(256, bool)
        breaks[list(BREAKS)] = True
        blank = breaks.copy()
        blank[[32, 9]] = True
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~blank[data]
        fresh = np.zeros(len(data) + 1, bool)
        fresh[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
        self.owner = np.searchsorted(offsets, starts, "right") - 1
        #: Words in one piece of one text share this number.
        self.piece = np.cumsum(breaks[data])[starts] + self.owner if len(starts) else self.owner
        folded = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        spelled = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        self.words = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(spelled), pa.py_buffer(folded[inside[1:-1]])])
        coded = languages.dictionary_encode()
        self.languages = languages
        code = coded.indices.to_numpy(zero_copy_only=False)
        salt = np.array([_language_hash(x) for x in coded.dictionary.to_pylist()] or [0], U64)
        self.hashed = [mix(hasher.load(data).spans(starts, ends) + salt[code[self.owner]])]

    def grow(self) -> None:
        """Hash the phrases that are one word longer than the last."""
        k, last = len(self.hashed), self.hashed[-1]
        self.hashed.append(mix(last[:-1] * U64(0x9E3779B97F4A7C15) + self.hashed[0][k:]) if len(last) else last)

    def counted(self, k: int, chosen: np.ndarray) -> pa.RecordBatch:
        """(language, phrase, h, n) of the distinct phrases of k words that begin at `chosen`."""
        hashed, first, n = np.unique(self.hashed[k - 1][chosen], return_index=True, return_counts=True)
        at = chosen[first]
        parts = [self.words.take(pa.array(at + i)) for i in range(k)]
        phrase = pc.binary_join_element_wise(*parts, b" ") if k > 1 else parts[0]
        return pa.RecordBatch.from_arrays(
            [self.languages.take(pa.array(self.owner[at])), phrase.cast(pa.string()), pa.array(hashed.view(np.int64)),
             pa.array(n.astype(np.int64))], ["language", "phrase", "h", "n"])


def phrase_counts(docs: DataFrame, k: int, words: np.ndarray | None = None, opened: np.ndarray | None = None) -> DataFrame:
    """(language, phrase, h, n): how often each phrase of k words occurs in
    `docs` (language, text). Beyond single words these are the phrases whose
    words are all in the bitmap `words`, and whose first or last k - 1 words
    are in the bitmap `opened`."""
    bound_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(lower=True)
        for batch, data, offsets in pieces(batches):
            found = Phrases(hasher, data, offsets, batch.column(batch.schema.get_field_index("language")).cast(pa.string()))
            size = len(found.owner) - k + 1
            if size <= 0:
                continue
            chosen = found.piece[:size] == found.piece[k - 1:]
            if k > 1:
                frequent = _has(words, found.hashed[0])
                for i in range(k):
                    chosen &= frequent[i:i + size]
                for _ in range(k - 2):
                    found.grow()
                at = np.flatnonzero(chosen)
                part = found.hashed[-1]
                chosen = at[_has(opened, part[at]) | _has(opened, part[at + 1])]
                found.grow()
            else:
                chosen = np.flatnonzero(chosen)
            yield found.counted(k, chosen)

    known = F.coalesce("language", F.lit(UNDETERMINED)).alias("language")
    found = docs.select(known, "text").mapInArrow(count, "language string, phrase string, h long, n long")
    return found.groupBy("language", "phrase", "h").agg(F.sum("n").alias("n"))


def opening_limits(words: DataFrame, opened: int) -> DataFrame:
    """(language, upto): parts that occur up to `upto` times are opened. These
    are about the `opened` rarest words of a language, or all if it has no more."""
    size = F.floor(F.log2("n")).cast("int")
    sizes = words.groupBy("language", size.alias("size")).agg(F.count(F.lit(1)).alias("held"))
    sofar = F.sum("held").over(Window.partitionBy("language").orderBy("size"))
    enough = sizes.withColumn("sofar", sofar).groupBy("language").agg(
        F.min(F.when(F.col("sofar") >= opened, F.col("size"))).alias("size"), F.max("size").alias("largest"))
    return enough.select("language", F.when(
        F.col("size") < F.col("largest"), F.pow(F.lit(2.0), F.col("size") + 1).cast("long") - 1).otherwise(EVERYTHING).alias("upto"))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(19,0)")


def scored(counts: DataFrame, totals: DataFrame, scale: int) -> DataFrame:
    """(language, phrase, a, l, r, n, score) of the phrases in `counts`
    (language, phrase, k, f) all of whose parts are there too: the lowest of
    floor(scale * a * n / (l * r)) over all cuts, of equals the first."""
    parts = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("k") - 1), lambda i: F.struct(
        i.alias("cut"), F.array_join(F.slice(parts, F.lit(1), i), " ").alias("left"),
        F.array_join(F.slice(parts, i + 1, F.col("k") - i), " ").alias("right")))
    rows = counts.where("k > 1").select("language", "phrase", "k", F.col("f").alias("a"), F.inline(cuts))
    side = lambda name, f: counts.select("language", F.col("phrase").alias(name), F.col("f").alias(f))
    joined = rows.join(side("left", "l"), ["language", "left"]).join(side("right", "r"), ["language", "right"])
    joined = joined.join(totals, "language").select(
        "*", _exact("a").alias("_a"), _exact("n").alias("_n"), _exact("l").alias("_l"), _exact("r").alias("_r"))
    score = F.expr(f"cast(cast({scale} as decimal(5,0)) * cast(_a * _n as decimal(33,0)) as decimal(38,0)) div cast(_l * _r as decimal(38,0))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    whole = joined.groupBy("language", "phrase", "k", "a", "n").agg(lowest.alias("best"), F.count(F.lit(1)).alias("cuts"))
    return whole.where(F.col("cuts") == F.col("k") - 1).select(
        "language", "phrase", "a", "best.l", "best.r", "n", "best.score")


def absorbed(counts: DataFrame, percent: int) -> DataFrame:
    """(language, phrase) of the phrases inside a longer one that occurs at
    least `percent` % as often. A phrase one word longer shows it, as counts
    only fall with length."""
    parts = F.split("phrase", " ")
    inner = F.array(F.array_join(F.slice(parts, F.lit(1), F.col("k") - 1), " "),
                    F.array_join(F.slice(parts, F.lit(2), F.col("k") - 1), " "))
    longer = counts.where("k > 2").select("language", F.col("f").alias("longer"), F.explode(inner).alias("phrase"))
    most = longer.groupBy("language", "phrase").agg(F.max("longer").alias("longer"))
    return counts.join(most, ["language", "phrase"]).where(
        100 * _exact("longer") >= percent * _exact("f")).select("language", "phrase")


def collocations(docs: DataFrame, limit: int = 2000, min_count: int = 100, longest: int = 5, scale: int = 1000,
                 absorb_percent: int = 100) -> DataFrame:
    """(language, rank, phrase, a, l, r, n, score): each language's `limit`
    best phrases that occur `min_count` times or more, from `docs` (language, text).

    Texts are cut at punctuation and line ends, and A-Z counts as a-z. Equal
    scores go by the number of occurrences, then by the phrase. Null texts have
    no words, a null language counts as "und", and a repeated row counts again.
    """
    single = stored(phrase_counts(docs, 1), "words")
    totals = stored(single.groupBy("language").agg(F.sum("n").alias("n")), "totals")
    frequent = stored(single.where(F.col("n") >= min_count), "frequent-words")
    words, waiting, settled, opened = bitmap(frequent), totals, None, OPENED * limit
    while True:
        of_open = waiting.select("language")
        limits = stored(opening_limits(frequent.join(of_open, "language", "left_semi"), opened), "limits")
        counts = last = frequent.join(of_open, "language", "left_semi").select("language", "phrase", "h", F.lit(1).alias("k"), F.col("n").alias("f"))
        for k in range(2, longest + 1):
            parts = bitmap(last.join(limits, "language").where(F.col("f") <= F.col("upto")))
            if not parts.any():
                break
            found = phrase_counts(docs, k, words, parts).where(F.col("n") >= min_count)
            last = stored(found.select("language", "phrase", "h", F.lit(k).alias("k"), F.col("n").alias("f")), "phrases")
            counts = counts.unionByName(last)
        # The best score that a phrase with a closed part at its beginning or end can have.
        bound = F.expr(f"cast({scale} * cast(n as decimal(33,0)) as decimal(38,0)) div cast(upto + 1 as decimal(20,0))")
        bounds = totals.join(limits, "language").select("language", F.when(F.col("upto") < EVERYTHING, bound).otherwise(-1).alias("bound"))
        sure = scored(counts, totals, scale).join(bounds, "language").where(F.col("score") > F.col("bound"))
        left = sure.join(absorbed(counts, absorb_percent), ["language", "phrase"], "left_anti")
        order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = stored(left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit), "best")
        done = best.groupBy("language").agg(F.count(F.lit(1)).alias("held")).join(bounds, "language", "right").where(
            (F.col("held") >= limit) | (F.col("bound") < 0)).select("language")
        ready = best.join(done, "language", "left_semi")
        settled = ready if settled is None else settled.unionByName(ready)
        waiting = stored(limits.join(done, "language", "left_anti"), "waiting")
        if waiting.isEmpty():
            return settled.select("language", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
        opened *= OPEN_GROWTH
