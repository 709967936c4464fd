"""Toxicity scores from two Kneser-Ney models of words.

One model is learned from toxic texts, one from ordinary ones. Each gives a
word the product of the probabilities of its bytes, every byte predicted from
all that stand before it in the word. Long words, and words of scripts that put
no spaces between them, are read in overlapping stretches, one from every
character, so that what stands far inside is judged like a word's beginning.
Counts of a class are discounted, and what that frees is shared out by the
counts of both classes together, which in turn fall back on how many different
words a byte continues. A beginning that is rare in both classes thus counts
for neither, and forms of a word never seen are judged by how they begin.

A text's score rests on its log-likelihood ratio divided by its number of
words, turned into a probability by a logistic curve. The curve is fitted to
labelled texts that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.arrow_rows import with_computed
from encore.llm.flat import U64, mix, pieces, signed
from encore.sources.scratch import stored

#: Bytes of a stretch. Longer words have one from every character.
DEPTH = 14
#: Stretches whose beginnings are looked at together.
ROWS = 1 << 16
#: Taken from every count of both classes together, and from every count of one class.
DISCOUNT = 0.75
CLASS_DISCOUNT = 6.0
#: A word's log-likelihood ratio counts from here on. Smaller and negative ones mostly reflect which subjects and languages
#: the labelled texts of a class happen to have.
LEAST_RATIO = 2.0
END = U64(257)
#: Letters and digits in lower case; other ASCII characters part words.
LETTER = np.array([i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i > 127 else 0
                   for i in range(256)], np.uint8)
#: Bytes that start a character of three or four bytes, without the block of punctuation and symbols.
WIDE = np.array([i >= 0xE0 and i != 0xE2 for i in range(256)])


def _word_table(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stretches as rows of DEPTH bytes padded with 0, text number of each,
    whether it counts as a word)."""
    letters = np.zeros(len(data) + DEPTH + 1, np.uint8)
    letters[:len(data)] = LETTER[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    inside = letters[:len(data)] > 0
    begins = inside & (first[:-1] | ~np.concatenate([[False], inside[:-1]]))
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(inside & (first[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    # Characters of a long word start stretches, but only wide ones stand for words.
    long = np.zeros(len(data) + 1, np.int8)
    long[starts[ends - starts > DEPTH]] += 1
    long[ends[ends - starts > DEPTH]] -= 1
    counts = begins | (inside & WIDE[data])
    stretched = counts | ((np.cumsum(long[:-1], dtype=np.int8) > 0) & (data & 0xC0 != 0x80))
    starts = np.flatnonzero(stretched)
    owner = np.searchsorted(offsets, starts, "right") - 1
    table = np.lib.stride_tricks.sliding_window_view(letters, DEPTH)[starts]
    left = np.minimum(ends[np.searchsorted(ends, starts, "right")] - starts, DEPTH).astype(np.uint8)
    table[np.arange(DEPTH, dtype=np.uint8) >= left[:, None]] = 0
    return table, owner, counts[starts]


def _distinct(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows and the number of the row that each one equals."""
    halves = np.zeros((len(table), 16), np.uint8)
    halves[:, :DEPTH] = table
    a, b = halves.view(U64).T
    keys = mix(a) + b * U64(0x9E3779B97F4A7C15)
    _, at, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return table[at], inverse


def _prefixes(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every beginning of each word (rows; column i has i bytes), the
    last of them marked as a whole word, and whether they exist."""
    keys = np.zeros((len(table), DEPTH + 2), U64)
    real = np.zeros(keys.shape, bool)
    real[:, 0] = True
    lengths = (table > 0).sum(axis=1)
    for i in range(DEPTH):
        keys[:, i + 1] = mix(keys[:, i] + U64(0x9E3779B97F4A7C15) * (table[:, i].astype(U64) + U64(1)))
        real[:, i + 1] = i < lengths
    rows = np.arange(len(table))
    keys[rows, lengths + 1] = mix(keys[rows, lengths] + END)
    real[rows, lengths + 1] = True
    return keys, real


@dataclass
class ToxicityModel:
    """Counts of word beginnings by key, what their discounts free for each
    class and how many bytes follow them, and the logistic curve."""

    keys: np.ndarray
    counts: np.ndarray
    followers: np.ndarray
    continued: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def ratios(self, table: np.ndarray) -> np.ndarray:
        """log P(word | toxic) - log P(word | ordinary) of each row, 0 below LEAST_RATIO."""
        if not len(table) or not len(self.keys):
            return np.zeros(len(table))
        return np.concatenate([self._ratios(table[i:i + ROWS]) for i in range(0, len(table), ROWS)])

    def _ratios(self, table: np.ndarray) -> np.ndarray:
        keys, real = _prefixes(table)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & real
        counts = np.where(known[..., None], self.counts[at], 0.0)
        followers = np.where(known[..., None], self.followers[at], 0.0)
        total = np.zeros(len(table))
        codes = np.concatenate([table, np.zeros((len(table), 1), np.uint8)], axis=1)
        for i in range(DEPTH + 1):
            use = real[:, i + 1] & known[:, i]
            context, new = counts[use, i], counts[use, i + 1]
            both, kinds = context.sum(axis=1), followers[use, i, 2]
            shared = np.maximum(new.sum(axis=1) - DISCOUNT, 0) + DISCOUNT * kinds * self.continued[codes[use, i]]
            shared = np.maximum(shared, 1e-9) / np.maximum(both, 1)
            logs = []
            for c in (0, 1):
                own = np.maximum(new[:, c] - CLASS_DISCOUNT, 0) + followers[use, i, c] * shared
                logs.append(np.log(np.where(context[:, c] > 0, own / np.maximum(context[:, c], 1), shared)))
            total[use] += logs[1] - logs[0]
        return np.where(total >= LEAST_RATIO, total, 0.0)


def _beginnings(rows: DataFrame) -> DataFrame:
    """(key, parent, byte, ordinary, toxic): word beginnings counted by class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches):
            words, owner, _ = _word_table(data, offsets)
            if not len(words):
                continue
            toxic = np.asarray(batch.column(batch.schema.get_field_index("toxic")))[owner].astype(np.int64)
            words, inverse = _distinct(words)
            counts = np.stack([np.bincount(inverse, 1 - toxic, len(words)), np.bincount(inverse, toxic, len(words))])
            for i in range(0, len(words), ROWS):
                table, by_class = words[i:i + ROWS], counts[:, i:i + ROWS]
                keys, real = _prefixes(table)
                row, column = np.nonzero(real[:, 1:])
                key, parent = keys[row, column + 1], keys[row, column]
                code = np.where(column < (table > 0).sum(axis=1)[row], table[row, np.minimum(column, DEPTH - 1)], 0)
                unique, at, same = np.unique(key, return_index=True, return_inverse=True)
                sums = [np.bincount(same, c[row], len(unique)).astype(np.int64) for c in by_class]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(unique)), pa.array(signed(parent[at])), pa.array(code[at].astype(np.int32)),
                     *map(pa.array, sums)], ["key", "parent", "byte", "ordinary", "toxic"])

    found = rows.select("toxic", "text").mapInArrow(run, "key long, parent long, byte int, ordinary long, toxic long")
    return found.groupBy("key", "parent", "byte").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _counted(rows: DataFrame, max_beginnings: int) -> ToxicityModel:
    seen = _beginnings(rows)
    parents = seen.groupBy(F.col("parent").alias("key")).agg(
        F.sum(F.least("ordinary", F.lit(CLASS_DISCOUNT))).alias("freed0"),
        F.sum(F.least("toxic", F.lit(CLASS_DISCOUNT))).alias("freed1"),
        F.count(F.lit(1)).alias("kinds"), F.sum("ordinary").alias("sum0"), F.sum("toxic").alias("sum1"))
    whole = seen.select("key", "byte", "ordinary", "toxic").join(parents, "key", "full")
    # The start of every word has no entry of its own; it is the sum of what follows.
    size = lambda a, b: F.coalesce(F.col(a), F.col(b), F.lit(0)).cast("double").alias(a)
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
    table = whole.select("key", size("ordinary", "sum0"), size("toxic", "sum1"), zero("freed0"), zero("freed1"),
                         zero("kinds"), F.coalesce("byte", F.lit(-1)).alias("byte"))
    frequent = table.where("ordinary + toxic > 1").orderBy(F.desc(F.col("ordinary") + F.col("toxic")), "key")
    frame = frequent.limit(max_beginnings).toArrow().to_pandas().sort_values("key", key=lambda k: k.to_numpy().view(U64))
    continued = np.full(256, 0.5)
    for byte, kinds in seen.groupBy("byte").count().collect():
        continued[byte] += kinds
    return ToxicityModel(
        frame["key"].to_numpy().view(U64), frame[["ordinary", "toxic"]].to_numpy(np.float32),
        frame[["freed0", "freed1", "kinds"]].to_numpy(np.float32), continued / continued.sum())


def with_ratio(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with `ratio`, the mean log-likelihood ratio of a text's words.
    Texts without words have 0."""

    def start() -> Callable[[pa.RecordBatch], list]:
        def score(batch: pa.RecordBatch) -> list:
            out = [np.zeros(0)]
            for _, data, offsets in pieces(iter([batch])):
                table, owner, counts = _word_table(data, offsets)
                distinct, inverse = _distinct(table) if len(table) else (table, np.zeros(0, np.int64))
                texts = len(offsets) - 1
                sums = np.bincount(owner, model.ratios(distinct)[inverse], texts)
                out.append(sums / np.maximum(np.bincount(owner[counts], minlength=texts), 1))
            return [np.concatenate(out)]

        return score

    return with_computed(docs, "ratio double", start)


def _fitted(ratio: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a weak
    pull towards a flat one."""
    scale = ratio.std() or 1.0
    x = np.stack([ratio / scale, np.ones(len(ratio))], axis=1)
    w = np.array([1.0, np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))])
    pull = np.diag([1e-2, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + pull, x.T @ (toxic - p) - pull @ w)
        w = w + step * min(1.0, 4 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, max_beginnings: int = 1_000_000,
        id_column: str = "doc_id") -> ToxicityModel:
    """Learn from the texts of `docs` with a label `toxic` of 0 or 1 in
    `labels`. Three quarters of them give the counts, the rest fits the curve.

    At most `max_rows` labelled ids are used, those with the smallest hashes,
    and the `max_beginnings` most frequent word beginnings are kept, so the
    model's size has a bound. Null ids and labels are left out; an id that is
    labelled both ways counts as toxic. Without labels every score is 0.5.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(id_column).isNotNull())
    known = known.groupBy(F.col(id_column).alias("_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.withColumn("_order", F.xxhash64("_id")).orderBy("_order", "_id").limit(max_rows)
    texts = docs.select(F.col(id_column).alias("_id"), "text").join(F.broadcast(chosen), "_id")
    rows = stored(texts.select("text", "toxic", F.pmod("_order", F.lit(4)).alias("part")), "labelled")
    model = _counted(rows.where("part > 0"), max_beginnings)
    rest = with_ratio(rows.where("part = 0").select("text", "toxic"), model)
    pairs = rest.select("ratio", F.col("toxic").cast("double")).toPandas().to_numpy(float)
    if len(pairs):
        model.slope, model.offset = _fitted(pairs[:, 0], pairs[:, 1])
    return model


def score(model: ToxicityModel, ratio: str = "ratio") -> Column:
    """The probability (0 to 1) that a text with this ratio is toxic."""
    return 1 / (1 + F.exp(-(F.col(ratio) * model.slope + model.offset)))
