"""Exact counts of strings of one to three words, looked up for whole chunks of text.

The distinct strings of a corpus grow with it and fit no single task. Each is
known by a 64-bit hash, whose upper bits are its bucket. Tasks send the hashes
of a chunk to the buckets as sorted arrays, each hash once with how often it
occurs; so the most frequent string costs a bucket no more than a rare one. The
bucket adds them up and answers every chunk with the sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.flat import U64, mix, pieces
from encore.sources.scratch import stored

#: Words for each bucket, and rounds in which the buckets are worked off to bound the shuffle.
BUCKET_WORDS = 750_000
ROUNDS = 4
#: Bytes of text in a chunk.
PIECE = 1 << 20

#: From (bytes, offsets) to the hash, kind and text number of each word.
Words = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def strings(hashed: np.ndarray, owner: np.ndarray, end: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """(keys, first) of tokens: the token, the last two and the last three as
    rows of keys, and whether a token begins a text. An end stands before each
    text; its first token has no string of three (0)."""
    first = np.ones(len(hashed), bool)
    first[1:] = owner[1:] != owner[:-1]
    pairs = mix(mix(np.where(first, end, np.roll(hashed, 1)) + U64(1)) + hashed)
    triples = np.where(first, U64(0), mix(mix(np.roll(pairs, 1) + U64(2)) + hashed))
    return np.stack([hashed, pairs, triples]), first


def packed(n: np.ndarray) -> bytes:
    """Whole numbers from 0 up, compressed. All lowest bytes come first, then the
    next ones, as far as the largest number needs them."""
    width = max(1, (int(n.max()).bit_length() + 7) // 8) if len(n) else 1
    planes = n.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()
    return np.array([width, len(n)], "<i4").tobytes() + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    width, n = np.frombuffer(data, "<i4", 2).tolist()
    planes = pa.decompress(memoryview(data)[8:], decompressed_size=width * n, codec="zstd")
    full = np.zeros((n, 8), np.uint8)
    full[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, n).T
    return full.view("<i8").ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys, by their distances."""
    return packed(np.diff(keys, prepend=U64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data).view(U64), dtype=U64)


def counted(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of `x` in ascending order, and how often each occurs."""
    x = np.sort(x)
    starts = np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1]])) if len(x) else np.zeros(0, np.int64)
    return x[starts], np.diff(np.append(starts, len(x)))


@dataclass
class Chunk:
    """The words of many texts: distinct hashes in ascending order with their
    kinds, and for each word its place among them and its text."""

    row: pa.RecordBatch
    distinct: np.ndarray
    kind: np.ndarray
    place: np.ndarray
    owner: np.ndarray

    @property
    def hashed(self) -> np.ndarray:
        return self.distinct[self.place]


def chunked(docs: DataFrame, id_type: str, start: Callable[[], Words]) -> DataFrame:
    """The words of (id, text) rows, many texts to a row, for `chunks_of`. Later
    steps need not read the texts again. `start` is called once in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words_of, chunk = start(), TaskContext.get().partitionId() << 36
        for batch, data, offsets in pieces(batches, "text", PIECE):
            hashed, kinds, owner = words_of(data, offsets)
            distinct, at, place = np.unique(hashed, return_index=True, return_inverse=True)
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
            parts = packed_keys(distinct), packed(kinds[at]), packed(place), packed(np.bincount(owner, minlength=len(batch)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk]), ids, pa.array([len(hashed)]), *(pa.array([part], pa.binary()) for part in parts)],
                ["chunk", "ids", "size", "words", "kinds", "places", "sizes"])
            chunk += 1

    return docs.mapInArrow(
        run, f"chunk long, ids array<{id_type}>, size long, words binary, kinds binary, places binary, sizes binary")


def chunks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Each row of `chunked`."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            words, kinds, places, sizes = (cell(row, c) for c in ("words", "kinds", "places", "sizes"))
            sizes = unpacked(sizes)
            yield Chunk(row, unpacked_keys(words), unpacked(kinds), unpacked(places), np.repeat(np.arange(len(sizes)), sizes))


def cell(row: pa.RecordBatch, column: str):
    """The value of a column in a batch of one row."""
    return row.column(row.schema.get_field_index(column))[0].as_py()


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> U64(32)) * U64(buckets) >> U64(32)).astype(np.int64)


def _sent(chunk: int, keys: np.ndarray, n: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Ascending keys and their counts as one row for each bucket."""
    bucket = _bucket(keys, buckets)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    cut = lambda x, code: pa.array([code(part) for part in np.split(x, starts[1:])] if len(x) else [], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[starts].astype(np.int32)), pa.array(np.full(len(starts), chunk)), cut(keys, packed_keys), cut(n, packed)],
        ["bucket", "chunk", "keys", "n"])


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row of a bucket the sums over the whole bucket."""
    current, rows = None, []

    def summed() -> pa.RecordBatch:
        keys = [unpacked_keys(row[1]) for row in rows]
        ends, keys = np.cumsum([len(k) for k in keys]), np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        n = np.concatenate([unpacked(row[2]) for row in rows])[order]
        found = np.empty(len(keys), np.int64)
        found[order] = np.add.reduceat(n, np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[0] for row in rows]), pa.array(np.full(len(rows), current, np.int32)),
             pa.array([packed(part) for part in np.split(found, ends[:-1])], pa.binary())], ["chunk", "bucket", "n"])

    for batch in batches:
        for bucket, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if bucket != current and rows:
                yield summed()
                rows = []
            current = bucket
            rows.append(row)
    if rows:
        yield summed()


def with_counts(chunks: DataFrame, end: np.uint64, counts: int) -> DataFrame:
    """Stored `chunks` with `found`, how often each distinct key of a chunk (see
    `strings`), in ascending order, occurs in those chunks whose number has the
    bit `counts`."""
    size = chunks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    buckets = ROUNDS * (1 + size // (ROUNDS * BUCKET_WORDS))
    answers = None
    for turn in range(ROUNDS):

        def send(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            for chunk in chunks_of(batches):
                number, keys = cell(chunk.row, "chunk"), strings(chunk.hashed, chunk.owner, end)[0].ravel()
                keys, n = counted(keys[_bucket(keys, ROUNDS) == turn])
                yield _sent(number, keys, n if number & counts else 0 * n, buckets)

        sent = chunks.mapInArrow(send, "bucket int, chunk long, keys binary, n binary")
        dealt = sent.repartition(max(8, buckets // ROUNDS), "bucket").sortWithinPartitions("bucket", "chunk")
        found = stored(dealt.mapInArrow(_answers, "chunk long, bucket int, n binary"), "string-counts")
        answers = found if answers is None else answers.unionByName(found)
    listed = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("found"))
    return chunks.join(listed.select("chunk", F.col("found.n").alias("found")), "chunk")
