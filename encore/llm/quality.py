"""Text quality by weak supervision.

Simple rules each vote a text good or bad or abstain. None is right alone, and
how far each can be trusted isn't known. Expectation-maximisation over the
vote patterns of the whole corpus estimates how often each rule votes which way
on good and on bad texts; a text is kept if its posterior probability of being
good reaches a threshold. One bad vote of a doubtful rule thus doesn't reject a
text, as it would if all rules had to pass.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.arrow_rows import with_computed
from encore.llm.flat import U64, SpanHasher, is_space, mix, pieces, words
from encore.sources.scratch import stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower",
            "n_bare_words", "n_exclamations", "n_doubled_words", "n_stops",
            "n_symbol_ends")
WINDOW = 8
SYMBOLS = b"#*$%&|<>"


def _rules() -> dict[str, tuple[Column, float | None, float]]:
    """Rule: the share it looks at, up to which value it votes good (None: it
    never does), and above which bad. Eight look for one symptom each, whose
    absence says little; the last two look at what ordinary prose has."""
    n, c = F.col("n_words"), F.col
    return {
        "symbols": (c("n_symbols") / n, None, 0.1),
        "symbol_ends": (c("n_symbol_ends") / n, None, 0.1),
        "repeated_words": (c("n_repeat_words") / n, None, 0.2),
        "repeated_lines": (c("n_dup_lines") / F.greatest(c("n_lines"), F.lit(1)), None, 0.3),
        "capitals": (c("n_upper") / F.greatest(c("n_upper") + c("n_lower"), F.lit(1)), None, 0.3),
        "bare_marks": (c("n_bare_words") / n, None, 0.1),
        "exclamations": (c("n_exclamations") / n, None, 0.2),
        "doubled_words": (c("n_doubled_words") / n, None, 0.15),
        "word_length": (F.abs(c("word_chars") / n - 6.0), 2.5, 6.0),
        "sentences": (F.abs(F.log(F.greatest(c("n_stops") / n, F.lit(1e-4)) / 0.08)), 1.2, 3.0),
    }


def _equal_earlier(keys: np.ndarray) -> np.ndarray:
    """True where a key equals one at a smaller index."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    return out


def _measure(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> np.ndarray:
    """MEASURES (rows) of each text (columns)."""
    texts = len(offsets) - 1

    def count(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    def per_text(owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner, minlength=texts)

    hasher.load(data)
    starts, ends, owner = words(data, offsets)
    hashed = hasher.spans(starts, ends)
    salt = mix(np.arange(texts, dtype=U64) + U64(1))

    # Words in windows of eight that occur twice or more in their text.
    n = max(0, len(hashed) - WINDOW + 1)
    rolled = np.zeros(n, U64)
    for i in range(WINDOW):
        rolled = rolled * U64(0x9E3779B97F4A7C15) + hashed[i:i + n]
    whole = np.flatnonzero(owner[:n] == owner[WINDOW - 1:WINDOW - 1 + n]) if n else np.zeros(0, np.int64)
    keys = rolled[whole] + salt[owner[whole]]
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    cover = np.zeros(len(hashed) + 1, np.int64)
    cover[whole[twice]] += 1
    np.subtract.at(cover, whole[twice] + WINDOW, 1)
    repeated = np.cumsum(cover[:-1]) > 0

    # Lines with a word that equal an earlier line of their text.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1])) if len(data) else np.zeros(0, np.int64)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data)).astype(np.int64)
    line_ends = np.where(data[line_ends - 1] == 10, line_ends - 1, line_ends) if len(line_starts) else line_ends
    solid = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[solid], line_ends[solid]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    again = _equal_earlier(hasher.spans(line_starts, line_ends) + salt[line_owner])

    inside = ~is_space(data)
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    letters = np.concatenate([[0], np.cumsum(upper | lower | (data >= 128) | ((data >= 48) & (data <= 57)))])
    doubled = np.zeros(len(hashed), bool)
    doubled[1:] = (hashed[1:] == hashed[:-1]) & (owner[1:] == owner[:-1])
    return np.stack([
        per_text(owner), count(inside & ((data & 0xC0) != 0x80)), count(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        per_text(line_owner[again]), per_text(owner[repeated]), per_text(line_owner), count(upper), count(lower),
        per_text(owner[letters[starts] == letters[ends]]), count(data == 33), per_text(owner[doubled]),
        per_text(owner[np.isin(data[ends - 1], np.frombuffer(b".?", np.uint8))]),
        per_text(owner[np.isin(data[ends - 1], np.frombuffer(SYMBOLS, np.uint8))]),
    ])


def with_measures(docs: DataFrame) -> DataFrame:
    """`docs` with the counts of MEASURES over each whole text, as longs.

    Words are runs of other characters than ASCII white space. Null and empty
    texts count 0 everywhere.
    """

    def start() -> Callable[[pa.RecordBatch], list]:
        hasher = SpanHasher()

        def measure(batch: pa.RecordBatch) -> list:
            parts = [_measure(data, offsets, hasher) for _, data, offsets in pieces(iter([batch]))]
            whole = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0), np.int64)
            return [pa.array(row.astype(np.int64)) for row in whole]

        return measure

    return with_computed(docs, ", ".join(f"{m} long" for m in MEASURES), start)


def votes() -> Column:
    """The votes of all rules as one number, a base-3 digit each: 0 bad, 1 abstain, 2 good."""
    total = F.lit(0)
    for i, (share, good, bad) in enumerate(_rules().values()):
        vote = F.when(share > bad, 0).when(share <= (-1 if good is None else good), 2).otherwise(1)
        total = total + vote * 3 ** i
    return F.when(F.col("n_words") > 0, total).otherwise((3 ** len(_rules()) - 1) // 2).cast("int")


def posteriors(patterns: np.ndarray, counts: np.ndarray, rules: int, rounds: int = 200) -> np.ndarray:
    """The probability that texts with each vote pattern are good.

    Rules are taken as independent for texts of one class. Good texts are
    expected to get a bad vote of a rule once in 200 times; this weighs as much
    as half the corpus and settles which class is the good one.
    """
    digits = patterns[:, None] // 3 ** np.arange(rules) % 3
    chosen = np.eye(3)[digits]
    share, weight = np.array([0.2, 0.8]), counts / max(1, counts.sum())
    says = np.stack([np.tile([0.4, 0.3, 0.3], (rules, 1)), np.tile([0.05, 0.25, 0.7], (rules, 1))])
    good = np.full(len(patterns), 0.5)
    for _ in range(rounds):
        log = np.log(share) + np.einsum("prv,crv->pc", chosen, np.log(says))
        log -= log.max(axis=1, keepdims=True)
        odds = np.exp(log)
        odds /= odds.sum(axis=1, keepdims=True)
        settled = np.abs(odds[:, 1] - good).max(initial=0) < 1e-6
        good = odds[:, 1]
        if settled:
            break
        mass = odds * weight[:, None]
        share = np.clip(mass.sum(axis=0), 1e-6, None)
        share /= share.sum()
        says = np.einsum("pc,prv->crv", mass, chosen) + 1e-4
        accused = says[:, :, 0] / says.sum(axis=2)
        accused[1] = (says[1, :, 0] + 0.5 / 200) / (says[1].sum(axis=1) + 0.5)
        says[:, :, 0] = 0
        says *= ((1 - accused) / says.sum(axis=2))[:, :, None]
        says[:, :, 0] = accused
    return good


def judged(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """`docs` with MEASURES, `quality` (posterior probability of a good text)
    and `good` (whether it reaches `least`).

    The votes of all texts are counted by pattern; there are 3**10 patterns at
    most, so their counts and probabilities stay small for any corpus. Texts
    without words get abstentions only. Clashing columns are replaced.
    """
    measured = stored(with_measures(docs).withColumn("_votes", votes()), "quality")
    seen = measured.groupBy("_votes").count().orderBy("_votes").collect()
    patterns, counts = (np.array([r[i] for r in seen], np.int64) for i in (0, 1))
    good = posteriors(patterns, counts, len(_rules()))
    table = docs.sparkSession.createDataFrame(
        [(int(p), float(g)) for p, g in zip(patterns, good)], "_votes int, quality double")
    return measured.drop("quality", "good").join(F.broadcast(table), "_votes").drop("_votes").withColumn(
        "good", F.col("quality") >= least)
