"""Texts of an Arrow batch as one flat byte array, and hashes of its spans.

Vectorised operators work on slices of a few MB: the UTF-8 bytes of many
texts back to back, with the offset at which each text starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Odd multipliers of two independent polynomial hashes.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def binary(column: pa.Array) -> pa.Array:
    """A string column as large_binary without nulls (null: empty)."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    column = column.cast(pa.large_binary())
    return column.fill_null(b"") if column.null_count else column


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices (rows, bytes, offsets) of about `max_bytes` of text. A longer
    text is a slice of its own, never cut."""
    for batch in batches:
        texts = binary(batch.column(batch.schema.get_field_index(column)))
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, "right")) - 1)
            yield batch.slice(first, last - first), raw[at[first]:at[last]], at[first:last + 1] - at[first]
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class SpanHasher:
    """64-bit hashes of arbitrary spans of a byte array in constant time each,
    from prefix sums of a polynomial in an odd base modulo 2**64."""

    def __init__(self, family: int = 0, lower: bool = False):
        self.base = BASES[family]
        self.inverse = pow(self.base, -1, 1 << 64)
        codes = np.arange(256, dtype=U64)
        if lower:
            codes[65:91] += U64(32)
        self.table = mix((codes + U64(1)) * U64(self.base))
        self.powers = self.inverses = np.ones(1, U64)

    def load(self, data: np.ndarray) -> SpanHasher:
        n = len(data) + 1
        if len(self.powers) < n:
            self.powers, self.inverses = (
                np.cumprod(np.concatenate([np.ones(1, U64), np.full(n - 1, b, U64)]), dtype=U64)
                for b in (self.base, self.inverse)
            )
        self.sums = np.zeros(n, U64)
        np.cumsum(self.table[data] * self.powers[:n - 1], out=self.sums[1:])
        return self

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, by start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:length + n] - self.sums[:n]) * self.inverses[:n])


def is_space(data: np.ndarray) -> np.ndarray:
    """True at the ASCII white space characters 0x20 and 0x09 to 0x0D."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, text number) of every run of other characters than
    white space; no word crosses two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_space(data)
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed values Spark stores."""
    return x.view(np.int64)
