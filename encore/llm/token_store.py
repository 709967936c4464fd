"""Token ids of a corpus in compressed binary blocks.

A block holds the ids of whole consecutive documents. Its ids are cut into
equal lanes that are coded side by side, one id of every lane in each step, so
that numpy does the work of a step for all lanes at once. Three predictions
are mixed: the id that followed the last two ids before, the id that followed
the last one, and how often each id has come up so far. How much weight the
first two get is learned from how often predictions of the same confidence
have been right. The mixture drives an arithmetic (range) coder. All models
start afresh in each block, and a block carries a checksum, so any block can be
read alone and damage stays within it.

Layout of a block, little-endian: magic "CMR1", crc32 of the ids as 32-bit
integers, number of ids, vocabulary size, number of lanes (4 bytes each); the
number of 16-bit words of each lane (4 bytes each); the words, lane by lane.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.arrow_rows import bound_batches
from encore.llm.bpe import encoder_of
from encore.llm.flat import pieces
from encore.sources.scratch import new_folder

MAGIC = b"CMR1"
LANES = 8192
U = np.uint64
TOP, LEAST = U(1 << 48), U(1 << 32)
CONTEXTS = 1 << 18
LEVELS = 16
SCHEMA = "part int, first long, doc_ids array<long>, lengths array<int>, block binary"


class Mixture:
    """The three predictions and their weights, shared by all lanes."""

    def __init__(self, vocabulary: int, lanes: int):
        self.pairs = np.full(CONTEXTS, -1, np.int32)
        self.pair_level = np.zeros(CONTEXTS, np.int8)
        self.singles = np.full(vocabulary, -1, np.int32)
        self.single_level = np.zeros(vocabulary, np.int8)
        self.hits = np.ones((2, LEVELS))
        self.tries = np.full((2, LEVELS), 4.0)
        self.counts, self.fresh = np.ones(vocabulary, np.int64), []
        self.cumulated()
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.step = 0

    def cumulated(self) -> None:
        """Take the ids since the last call into the counts."""
        if self.fresh:
            self.counts += 32 * np.bincount(np.concatenate(self.fresh), minlength=len(self.counts))
            self.fresh = []
        if self.counts.sum() > 1 << 21:
            self.counts = (self.counts + 1) >> 1
        self.bounds, self.owners = np.concatenate([[0], np.cumsum(self.counts)]), None

    def ids_at(self, places: np.ndarray) -> np.ndarray:
        """The ids in whose share of the counts these places lie."""
        if self.owners is None:
            self.owners = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)
        return self.owners.take(places)

    def counts_at(self, ids: np.ndarray) -> np.ndarray:
        return self.counts.take(ids).astype(U)

    def predict(self) -> tuple[np.ndarray, ...]:
        """The ids expected by the last two and by the last id, with the
        shares of 65536 that they get."""
        self.place = (self.before * 0x9E3779B1 + self.last * 0x85EBCA6B) >> 7 & CONTEXTS - 1
        self.first, self.second = self.pairs.take(self.place), self.singles.take(self.last)
        self.levels = self.pair_level.take(self.place), self.single_level.take(self.last)
        share = (60000 * self.hits / self.tries).astype(np.int64) + 1
        one = np.where(self.first >= 0, share[0].take(self.levels[0]), 0)
        two = np.where((self.second >= 0) & (self.second != self.first),
                       (65536 - one) * share[1].take(self.levels[1]) >> 16, 0)
        return self.first, self.second, one, two

    def update(self, ids: np.ndarray) -> None:
        own = ids.astype(np.int32)
        for i, (table, level, at, guess, was) in enumerate((
            (self.pairs, self.pair_level, self.place, self.first, self.levels[0]),
            (self.singles, self.single_level, self.last, self.second, self.levels[1]),
        )):
            hit = guess == own
            kind = was + np.int8(LEVELS) * hit + np.int8(2 * LEVELS) * (guess < 0)
            missed, met, _ = np.bincount(kind, minlength=3 * LEVELS).reshape(3, LEVELS)
            self.tries[i] += missed + met
            self.hits[i] += met
            # A guess is replaced once its confidence is used up.
            table[at] = np.where(hit | (was > 1), guess, own)
            level[at] = np.where(hit, np.minimum(was + 1, LEVELS - 1), was >> 1)
        self.fresh.append(ids)
        self.step += 1
        if self.step < 4 or self.step % 16 == 0:
            self.cumulated()
        self.before, self.last = self.last, ids


def _lanes(n: int) -> tuple[int, int]:
    lanes = max(1, min(LANES, n // 64))
    return lanes, -(-n // lanes)


def _normalised(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes that must shift a 16-bit word out (or in), and the widths."""
    settled = (low ^ (low + width)) < TOP
    small = ~settled & (width < LEAST)
    if small.any():
        width = np.where(small, (~low + U(1)) & (LEAST - U(1)), width)
    return settled | small, width


def pack(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block of ids (each below `vocabulary`)."""
    n = len(ids)
    head = struct.pack("<4sIIII", MAGIC, zlib.crc32(ids.astype("<u4").tobytes()), n, vocabulary, _lanes(n)[0])
    if not n:
        return head + struct.pack("<I", 0)
    lanes, steps = _lanes(n)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = Mixture(vocabulary, lanes)
    low, width = np.zeros(lanes, U), np.full(lanes, (1 << 64) - 1, U)
    out, at = np.zeros((lanes, 2 * steps + 16), np.uint16), np.zeros(lanes, np.int64)

    def shift(which: np.ndarray) -> None:
        nonlocal out
        if at.max() + 1 >= out.shape[1]:
            out = np.concatenate([out, np.zeros_like(out)], axis=1)
        rows = np.flatnonzero(which)
        out[rows, at[rows]] = low[rows] >> U(48)
        at[rows] += 1
        low[rows] <<= U(16)
        width[rows] <<= U(16)

    for row in grid:
        first, second, one, two = model.predict()
        unit = width >> U(16)
        by_first = row == first
        by_second = (row == second) & (two > 0) & ~by_first
        other = np.flatnonzero(~(by_first | by_second))
        start = np.where(by_first, 0, np.where(by_second, one, one + two)).astype(U)
        size = np.where(by_first, one, np.where(by_second, two, 65536 - one - two)).astype(U)
        low += start * unit
        width = size * unit
        rare = row[other]
        unit = width[other] // U(model.bounds[-1])
        low[other] += unit * model.bounds.take(rare).astype(U)
        width[other] = unit * model.counts_at(rare)
        model.update(row)
        moving, width = _normalised(low, width)
        while moving.any():
            shift(moving)
            moving, width = _normalised(low, width)
    for _ in range(4):
        shift(np.ones(lanes, bool))
    words = np.concatenate([out[i, :k] for i, k in enumerate(at)]).astype("<u2")
    return head + at.astype("<u4").tobytes() + words.tobytes()


def unpack(block: bytes) -> np.ndarray:
    """The ids of a block. A damaged block raises ValueError."""
    magic, check, n, vocabulary, lanes = struct.unpack_from("<4sIIII", block)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    if not n:
        return np.zeros(0, np.int64)
    steps = -(-n // lanes)
    lengths = np.frombuffer(block, "<u4", lanes, 20).astype(np.int64)
    words = np.concatenate([np.frombuffer(block, "<u2", offset=20 + 4 * lanes), np.zeros(8, "<u2")]).astype(U)
    at = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    model = Mixture(vocabulary, lanes)
    low, width = np.zeros(lanes, U), np.full(lanes, (1 << 64) - 1, U)
    code = np.zeros(lanes, U)
    last = len(words) - 1
    for _ in range(4):
        code = code << U(16) | words[np.minimum(at, last)]
        at += 1
    grid = np.zeros((steps, lanes), np.int64)
    for step in range(steps):
        first, second, one, two = model.predict()
        unit = width >> U(16)
        spot = np.minimum((code - low) // unit, U(65535)).astype(np.int64)
        by_first, by_second = spot < one, (spot >= one) & (spot < one + two)
        other = np.flatnonzero(~(by_first | by_second))
        start = np.where(by_first, 0, np.where(by_second, one, one + two)).astype(U)
        size = np.where(by_first, one, np.where(by_second, two, 65536 - one - two)).astype(U)
        low = low + start * unit
        width = size * unit
        unit = width[other] // U(model.bounds[-1])
        place = np.minimum((code[other] - low[other]) // unit, U(model.bounds[-1] - 1)).astype(np.int64)
        ids, rare = np.where(by_first, first, second).astype(np.int64), model.ids_at(place)
        ids[other] = rare
        low[other] += unit * model.bounds.take(rare).astype(U)
        width[other] = unit * model.counts_at(rare)
        grid[step] = ids
        model.update(ids)
        moving, width = _normalised(low, width)
        while moving.any():
            rows = np.flatnonzero(moving)
            code[rows] = code[rows] << U(16) | words[np.minimum(at[rows], last)]
            at[rows] += 1
            low[rows] <<= U(16)
            width[rows] <<= U(16)
            moving, width = _normalised(low, width)
    ids = grid.T.reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("a block of token ids is damaged")
    return ids


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int = 1, block_ids: int = 1 << 21,
                 id_column: str = "doc_id") -> str:
    """Write the ids of each whole text, followed by `end_id`, to new files
    under `path` and return `path`.

    Documents are in ascending order of id over all files (nulls first; equal
    ids by text); null texts count as empty. A row of the files is one block
    of whole documents with at least `block_ids` ids, except for the last of
    each part: number of its part, ids before it in that part, the documents,
    their numbers of ids, and the block. Spark commits a file when its task
    has finished, so a repeated task leaves no second copy.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encoder = TaskContext.get().partitionId(), encoder_of(vocabulary)
        ending = np.array([end_id], "<i4").tobytes()
        names, lengths, ids, size, before = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(ids), "<i4").astype(np.int64), encoder.size)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([names], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int32())), pa.array([packed], pa.binary())],
                ["part", "first", "doc_ids", "lengths", "block"])

        for batch in batches:
            for rows, _, _ in pieces([batch]):
                found, ends = encoder.encode_all(rows.column("text").to_pylist())
                for name, a, b in zip(rows.column("id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                    own = found[a:b].tobytes() + ending
                    names.append(name)
                    lengths.append(len(own) // 4)
                    ids.append(own)
                    size += lengths[-1]
                    if size >= block_ids:
                        yield block()
                        before += size
                        names, lengths, ids, size = [], [], [], 0
        if names:
            yield block()

    bound_batches(docs.sparkSession)
    ordered = docs.select(F.col(id_column).cast("long").alias("id"), "text").repartitionByRange("id")
    ordered.sortWithinPartitions("id", "text").mapInArrow(run, SCHEMA).write.parquet(path)
    return path


def read_tokens(spark, path: str) -> DataFrame:
    """(doc_id, start, token_ids binary) of every stored document: `start` is
    the number of ids before it in the whole store, the ids are little-endian
    32-bit integers. Damaged blocks raise an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, names, lengths, block = (batch.column(i)[row].as_py() for i in range(4))
                ids = unpack(block).astype("<i4")
                ends = np.cumsum(lengths)
                raw = [x.tobytes() for x in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(names, pa.int64()), pa.array(start + ends - lengths, pa.int64()),
                    pa.array(raw, pa.binary())], ["doc_id", "start", "token_ids"])

    blocks = spark.read.schema(SCHEMA).parquet(path)
    # One row for each part: as many as the tasks that wrote, whatever the amount of text.
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = blocks.groupBy("part").agg(F.sum(length).alias("size"))
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("offset"))
    placed = blocks.join(F.broadcast(offsets), "part").select(
        (F.col("first") + F.col("offset")).alias("start"), "doc_ids", "lengths", "block")
    return placed.mapInArrow(run, "doc_id long, start long, token_ids binary")


def token_round_trip(docs: DataFrame, vocabulary: str, end_id: int = 1) -> DataFrame:
    """Write the corpus as token ids in shared storage and read it back."""
    path = write_tokens(docs, vocabulary, new_folder(docs.sparkSession, "tokens"), end_id)
    return read_tokens(docs.sparkSession, path)
