"""Log-probabilities of whole texts under a maximum-entropy model and what
followed the same words before.

How often a token followed the last word, and the last two, is counted exactly
over all training texts, so what is known of word order grows with them. These
shares are mixed with the maximum-entropy model, which judges what never stood
together. The more often a context was seen, the more its own shares may count;
how much is fitted to all training texts, each word without its own contribution.

In the maximum-entropy model the probability of a token is that of its class,
given what stands before it, times that of the token within its class. The most
frequent words have classes of their own, all others share classes by the last
bytes of the word. Classes are predicted by a softmax over the sum of the
weights of the features that are present: the last word, the last two together,
and the word before the last alone. Features are hashed into a table of fixed
size. Within a class, tokens have the shares of their counts over the training
texts.

Weights are learned in one pass: each task takes gradient steps over its share
of the texts, and the tasks' weights are averaged, feature by feature,
according to how often each of them saw the feature.

The classes of frequent words, a bounded number, go to all tasks. Texts are cut
into words once; counts of words and strings are looked up by Spark for each
chunk of them, and what is known of each token is stored for the last two steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.arrow_rows import bound_batches
from encore.llm.flat import U64, SpanHasher, mix, signed, words
from encore.llm.word_strings import ROUNDS, Words, cell, chunked, chunks_of, packed, strings, unpacked, with_counts
from encore.sources.scratch import stored

END = U64(0x5EED)
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)])
OWN_CLASSES = 20
SHARED_CLASSES = 12
CLASSES = OWN_CLASSES + SHARED_CLASSES
FEATURE_ROWS = 1 << 16
STEP_TOKENS = 1 << 13
#: Tokens whose classes are predicted at once, few enough for a processor's cache.
BLOCK_TOKENS = 1 << 10
RATE = 0.25
#: Contexts are told apart by the binary logarithm of their count when shares are mixed.
SIZES = 40
#: Steps of half a power of two by which probabilities are compared when the trust is fitted.
STEPS = 128
#: What a chunk of texts is for, in the lowest bits of its number.
SCORED, FITTED = 1, 2


def tokens(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, ...]:
    """(hashes, shared classes, text numbers) of the words of each text and of
    one end each."""
    hasher.load(data)
    starts, ends, owner = words(data, offsets)
    texts = len(offsets) - 1
    at = np.arange(len(starts)) + owner
    hashed = np.full(len(starts) + texts, END, U64)
    hashed[at] = hasher.spans(starts, ends)
    tail = LOWER[data[ends - 1]] * 7 + LOWER[data[np.maximum(ends - 2, starts)]] * 3
    kinds = np.zeros(len(hashed), np.int64)
    kinds[at] = tail % SHARED_CLASSES
    return hashed, kinds, np.repeat(np.arange(texts), np.bincount(owner, minlength=texts) + 1)


def features(hashed: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each token (three columns)."""
    last, before = np.zeros(len(hashed), U64), np.zeros(len(hashed), U64)
    last[1:] = np.where(owner[1:] == owner[:-1], hashed[:-1], U64(0))
    before[2:] = np.where(owner[2:] == owner[:-2], hashed[:-2], U64(0))
    keys = np.stack([last + U64(1), mix(before + U64(2)) + last, mix(before + U64(3))], axis=1)
    return (mix(keys) >> U64(48)).astype(np.int64)


def word_counts(chunks: DataFrame, gathered: int = 1_000_000) -> DataFrame:
    """(word hash, shared class, n) over whole texts, an end for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def summed() -> pa.RecordBatch:
            hashed, kinds, n = (np.concatenate(x) for x in zip(*parts))
            unique, at, place = np.unique(hashed, return_index=True, return_inverse=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(signed(unique)), pa.array(kinds[at].astype(np.int32)),
                 pa.array(np.bincount(place, n).astype(np.int64))], ["word", "kind", "n"])

        for chunk in chunks_of(batches):
            parts.append((chunk.distinct, chunk.kind.astype(np.int8), np.bincount(chunk.place)))
            size += len(chunk.distinct)
            if size > gathered:
                yield summed()
                parts, size = [], 0
        if parts:
            yield summed()

    found = chunks.mapInArrow(run, "word long, kind int, n long")
    return found.groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Corpus totals, the words with classes of their own in order of their
    hashes, and what the classes hold."""

    total: int
    distinct: int
    words: np.ndarray
    own: np.ndarray
    norms: np.ndarray

    def classes(self, hashed: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """The class of each token."""
        if not len(self.words):
            return OWN_CLASSES + kinds
        at = np.minimum(np.searchsorted(self.words, hashed), len(self.words) - 1)
        return np.where(self.words[at] == hashed, self.own[at], OWN_CLASSES + kinds)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals of stored `word_counts` and its OWN_CLASSES most frequent words."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(OWN_CLASSES).collect()
    mass = np.zeros((SHARED_CLASSES, 2))
    for kind, n, kinds in counts.groupBy("kind").agg(F.sum("n"), F.count(F.lit(1))).collect():
        mass[kind] = n, kinds
    for row in frequent:
        mass[row.kind] -= row.n, 1
    found = np.array([row.word for row in frequent], np.int64).view(U64)
    # Each shared class has room for one word that was never seen, as the corpus has in the base score.
    norms = np.concatenate([np.ones(OWN_CLASSES), mass[:, 0] + 0.5 * (mass[:, 1] + 1)])
    return Vocabulary(total, distinct, np.sort(found), np.argsort(found), norms)


def _class_shares(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The probability of each class for tokens with the features `rows`."""
    out = np.empty((len(rows), weights.shape[1]), weights.dtype)
    for i in range(0, len(rows), BLOCK_TOKENS):
        last, both, before = rows[i:i + BLOCK_TOKENS].T
        part = np.take(weights, last, axis=0, out=out[i:i + BLOCK_TOKENS], mode="clip")
        part += weights[both]
        part += weights[before]
        part += weights[FEATURE_ROWS]
        part -= part.max(axis=1, keepdims=True)
        np.exp(part, out=part)
        part /= part.sum(axis=1, keepdims=True)
    return out


def _class_logs(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.log(_class_shares(weights, rows))


def _summed(error: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the rows `order` of `error`, a new sum at each of `starts`. Most
    features occur once in a step, and adding up costs far more than copying."""
    total, size = error[order[starts]], np.diff(np.append(starts, len(order)))
    more = np.flatnonzero(size > 1)
    if len(more):
        later = np.delete(order, starts)
        total[more] += np.add.reduceat(error[later], (starts - np.arange(len(starts)))[more], axis=0)
    return total


def _learn(weights: np.ndarray, spread: np.ndarray, seen: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step, scaled by the sizes of earlier gradients (AdaGrad)."""
    error = _class_shares(weights, rows)
    error[np.arange(len(rows)), classes] -= 1
    flat = rows.T.ravel()
    # Sorting features together with their places is faster than argsort.
    feature, order = np.divmod(np.sort(flat * len(flat) + np.arange(len(flat))), len(flat))
    starts = np.flatnonzero(np.concatenate([[True], np.diff(feature) > 0]))
    touched = np.append(feature[starts], FEATURE_ROWS)
    slope = np.concatenate([_summed(error, order % len(rows), starts), error.sum(axis=0)[None]])
    spread[touched] += np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
    slope *= (RATE / np.sqrt(spread[touched] + 1e-6))[:, None]
    weights[touched] -= slope
    seen[touched] += np.append(np.diff(np.append(starts, len(flat))), len(rows))


def train(chunks: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Class weights of every feature, from all of `chunks`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((FEATURE_ROWS + 1, CLASSES), np.float32)
        spread, seen = np.zeros(FEATURE_ROWS + 1, np.float32), np.zeros(FEATURE_ROWS + 1, np.float32)
        for chunk in chunks_of(batches):
            rows, classes = features(chunk.hashed, chunk.owner), vocabulary.classes(chunk.distinct, chunk.kind)[chunk.place]
            for i in range(0, len(rows), STEP_TOKENS):
                _learn(weights, spread, seen, rows[i:i + STEP_TOKENS], classes[i:i + STEP_TOKENS])
        if seen[FEATURE_ROWS]:
            summed = np.concatenate([weights * seen[:, None], seen[:, None]], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([summed.tobytes()], pa.binary())], ["sums"])

    # The sums have the size of the model; tasks add them up in a tree before the driver sees the last few.
    learned, parts = chunks.mapInArrow(run, "sums binary"), chunks.rdd.getNumPartitions()
    while parts > 8:
        parts = -(-parts // 16)
        learned = learned.repartition(parts).mapInArrow(_added, "sums binary")
    summed = np.zeros((FEATURE_ROWS + 1, CLASSES + 1), np.float32)
    for sums in stored(learned, "weights").toArrow()["sums"]:
        summed += np.frombuffer(sums.as_buffer(), np.float32).reshape(summed.shape)
    return summed[:, :-1] / np.maximum(summed[:, -1:], 1)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all rows, one after the other."""
    total = None
    for batch in batches:
        for sums in batch.column(0):
            one = np.frombuffer(sums.as_buffer(), np.float32)
            total = one.copy() if total is None else np.add(total, one, out=total)
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def _words() -> Words:
    hasher = SpanHasher(lower=True)
    return lambda data, offsets: tokens(data, offsets, hasher)


@dataclass
class Evidence:
    """What is known of each token of some texts: its text, its count, its
    maximum-entropy probability, and for the last word and the last two how
    often they were seen and how often the token followed."""

    owner: np.ndarray
    n: np.ndarray
    model: np.ndarray
    contexts: np.ndarray
    followed: np.ndarray


def judged(known: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, id_type: str) -> DataFrame:
    """What `_evidence` reads, for each of the chunks with counts in `known`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks_of(batches):
            hashed = chunk.hashed
            keys, _ = strings(hashed, chunk.owner, END)
            _, inverse = np.unique(keys, return_inverse=True)
            n = np.concatenate([unpacked(part) for part in cell(chunk.row, "found")])[inverse.reshape(keys.shape)]
            rows, classes = features(hashed, chunk.owner), vocabulary.classes(chunk.distinct, chunk.kind)[chunk.place]
            model = np.where(classes >= OWN_CLASSES, n[0] + 0.5, 1) / vocabulary.norms[classes]
            for i in range(0, len(rows), BLOCK_TOKENS):
                part = slice(i, i + BLOCK_TOKENS)
                shares = _class_shares(weights, rows[part])
                model[part] *= np.maximum(shares[np.arange(len(shares)), classes[part]], np.finfo(np.float32).tiny)
            kept = [chunk.row.column(chunk.row.schema.get_field_index(c)) for c in ("chunk", "ids", "sizes")]
            parts = *(packed(x) for x in n), packed(model.astype(np.float32).view(np.uint32))
            yield pa.RecordBatch.from_arrays(
                [*kept, *(pa.array([x], pa.binary()) for x in parts)], ["chunk", "ids", "sizes", "n1", "n2", "n3", "model"])

    return known.mapInArrow(
        run, f"chunk long, ids array<{id_type}>, sizes binary, n1 binary, n2 binary, n3 binary, model binary")


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Evidence]]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            sizes, *n, model = (unpacked(cell(row, c)) for c in ("sizes", "n1", "n2", "n3", "model"))
            n, first = np.stack(n).astype(float), np.zeros(len(model), bool)
            first[np.cumsum(sizes) - sizes] = True
            # An end stands before each text. First tokens have no longer context.
            contexts = np.stack([np.where(first, n[0, -1], np.roll(n[0], 1)), np.where(first, 0, np.roll(n[1], 1))])
            model = model.astype(np.uint32).view(np.float32).astype(float)
            yield row, Evidence(np.repeat(np.arange(len(sizes)), sizes), n[0], model, contexts, n[1:])


def _sizes(contexts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(contexts, 1)), SIZES - 1).astype(np.int64)


def mixed(model: np.ndarray, contexts: np.ndarray, followed: np.ndarray, trust: np.ndarray) -> np.ndarray:
    """Probabilities of tokens: the shares of what followed the last word, and
    then the last two, mixed with `model` by the trust in contexts of a size."""
    for seen, n, own in zip(contexts, followed, trust):
        part = np.where(seen > 0, own[_sizes(seen)], 0)
        model = part * n / np.maximum(seen, 1) + (1 - part) * model
    return model


def _cells(e: Evidence) -> pa.RecordBatch:
    """What `fitted_trust` needs of training tokens, each left out of the counts:
    how many are alike in the sizes of both contexts and, to half a power of two,
    in how much likelier their shares make them than the model does. The sums of
    the logarithms keep the exact mean of each cell."""
    cell, logs = np.zeros(len(e.model), np.int64), []
    for seen, n in zip(e.contexts - 1, e.followed - 1):
        use = (seen > 0) & (n >= 0)
        ratio = np.where(use, n / np.maximum(seen, 1), 0) / e.model
        log = np.log2(np.where(ratio > 0, ratio, 1))
        step = np.where(ratio > 0, np.clip(np.floor(2 * log) + STEPS // 2, 1, STEPS - 1), 0).astype(np.int64)
        cell = (cell * (SIZES + 1) + np.where(use, _sizes(seen), SIZES)) * STEPS + step
        logs.append(log)
    unique, inverse, n = np.unique(cell, return_inverse=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(unique), pa.array(n), *(pa.array(np.bincount(inverse, log, len(unique))) for log in logs)],
        ["cell", "n", "log1", "log2"])


def fitted_trust(cells: np.ndarray, n: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The trust for `mixed` under which the training tokens counted in `_cells`
    are most likely (expectation-maximisation)."""
    trust, likelier = np.full((2, SIZES), 0.1), np.ones(len(cells))
    for level, code in enumerate((cells // ((SIZES + 1) * STEPS), cells % ((SIZES + 1) * STEPS))):
        size, step = code // STEPS, code % STEPS
        ratio, use = np.where(step > 0, np.exp2(logs[level] / n), 0), size < SIZES
        own_size, weight, gain = size[use], n[use], ratio[use] / likelier[use]
        # One unit for each side keeps sizes that were hardly seen from the extremes.
        total = np.bincount(own_size, weight, SIZES) + 10.0
        for _ in range(40):
            own = trust[level][own_size] * gain
            own /= own + 1 - trust[level][own_size]
            trust[level] = (np.bincount(own_size, own * weight, SIZES) + 1) / total
        part = np.where(use, trust[level][np.minimum(size, SIZES - 1)], 0)
        likelier = part * ratio + (1 - part) * likelier
    return trust


def scored(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", trained: Column | None = None) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of each text.

    `score` is the model's log10 probability of the whole text, `base_score`
    that of its tokens by their counts in `training` alone. A-Z count as lower
    case; words are runs of other characters than ASCII white space, and one
    end follows them. Null, empty and blank texts are an end only. Repeated
    rows are scored each. If `docs` holds all of `training`, the condition
    `trained` may mark those rows, which spares looking them up twice.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    parts = [(docs, SCORED), (training, FITTED)] if trained is None else [
        (docs.where(~trained), SCORED), (docs.where(trained), SCORED | FITTED)]
    texts = [chunked(rows.select(F.col(id_column).alias("id"), "text"), kind, _words).withColumn("chunk", F.col("chunk") * 4 + use)
             for rows, use in parts]
    chunks_for = lambda rows, use: rows.where(F.col("chunk").bitwiseAND(F.lit(use)) != 0)
    chunks = stored(texts[0].unionByName(texts[1]), "words")
    learned = chunks_for(chunks, FITTED)
    words_known = vocabulary(stored(word_counts(learned), "word-counts"))
    weights = train(learned, words_known)
    known = with_counts(chunks, END, FITTED)
    # A part of the chunks at a time bounds the shuffle that brings them their counts.
    found = reduce(DataFrame.unionByName, [
        stored(judged(known.where(F.pmod(F.hash("chunk"), F.lit(ROUNDS)) == turn), words_known, weights, kind), "evidence")
        for turn in range(ROUNDS)])

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, e in _evidence(batches):
            yield _cells(e)

    counted = chunks_for(found, FITTED).mapInArrow(cells, "cell long, n long, log1 double, log2 double").groupBy("cell").agg(
        *(F.sum(c).alias(c) for c in ("n", "log1", "log2"))).toArrow()
    cell, n, *logs = (column.to_numpy() for column in counted.columns)
    trust = fitted_trust(cell, n, np.stack(logs))
    room = float(np.log10(words_known.total + 0.5 * (words_known.distinct + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, e in _evidence(batches):
            ids = row.column(row.schema.get_field_index("ids")).flatten()
            total = lambda x: pa.array(np.bincount(e.owner, x, len(ids)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.bincount(e.owner)), pa.array(np.bincount(e.owner[e.n > 0], minlength=len(ids))),
                 pa.array(np.full(len(ids), words_known.total)), total(np.log10(e.n + 0.5) - room),
                 total(np.log10(mixed(e.model, e.contexts, e.followed, trust)))],
                ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return chunks_for(found, SCORED).mapInArrow(
        run, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
