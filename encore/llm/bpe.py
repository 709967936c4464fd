"""Byte-pair encoding with batched merge rounds.

The texts of a batch are cut into words by numpy, and only words not seen
before in a worker are encoded, many at a time. Their symbols lie in one flat
array; in each round every word merges its pair of lowest rank, found by binary
search over the sorted pair keys, until no word has a known pair left.

The tokenizer file is that of the `tokenizers` library: a BPE model over bytes
with a word-end suffix, lower-casing, NFC, and special tokens that are
recognised in the text. Results equal the library's.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Callable, Iterable
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from encore.llm.arrow_rows import with_computed
from encore.llm.flat import pieces

NEVER = np.iinfo(np.int32).max
#: The words of a tokenizer file that this module can read.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, LETTER, NUMBER, OTHER = range(4)


def vocabulary_text(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content, read on the driver and sent to the tasks
    with the job; its size does not depend on the data."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where printable in Latin-1, else one from 256 on, in order."""
    own = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    other = iter(range(256, 512))
    return [chr(b if own[b] else next(other)) for b in range(256)]


def character_kinds() -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER for every code point."""
    import regex

    characters = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(characters), OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, characters):
            kinds[found.start():found.end()] = kind
    return kinds


def word_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """True where a word of PATTERN or white space begins. The last character
    must be white space."""
    fresh = np.ones(len(codes), bool)
    fresh[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
    marks = np.flatnonzero(fresh & (codes == ord("'")))
    marks = marks[kinds[marks + 1] == LETTER]
    one, two = codes[marks + 1], codes[marks + 2]
    short = np.isin(one, list(b"stmd"))
    long = (np.isin(one, list(b"rv")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    fresh[marks[short | long] + 1] = False
    fresh[marks[short] + 2] = True
    fresh[marks[long] + 3] = True
    return fresh


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a binary array without nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, np.int32)[values.offset:values.offset + len(values) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


class Encoder:
    """Ids of texts, with a store of the words met so far."""

    def __init__(self, vocabulary: str, kept_words: int = 500_000):
        import regex

        spec = json.loads(vocabulary)
        model = spec["model"]
        if spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] != PATTERN:
            raise ValueError("the tokenizer file cuts words by another pattern")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.size = 1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        self.tokens = [""] * self.size
        for token, number in vocab.items():
            self.tokens[number] = token
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, number in self.special.items():
            self.tokens[number] = token
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.final = np.array([vocab[c + suffix] for c in letters], np.int32)
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.limit = kept_words
        self.forget()

    def forget(self) -> None:
        """Empty the store of words, but for the special tokens."""
        self.words = pa.array([t.encode() for t in self.special], pa.binary())
        self.word_ids = pa.array([np.array([i], "<i4").tobytes() for i in self.special.values()], pa.binary())

    def merge(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of non-empty words, given as bytes and offsets."""
        lengths, ends = np.diff(offsets), offsets[1:]
        symbols = self.inner[raw]
        symbols[ends - 1] = self.final[raw[ends - 1]]
        owner = np.repeat(np.arange(len(lengths)), lengths)
        done_symbols, done_owners = [], []
        while len(symbols):
            ranks = np.full(len(symbols), NEVER, np.int32)
            inside = np.flatnonzero(owner[1:] == owner[:-1])
            wanted = symbols[inside].astype(np.int64) * self.size + symbols[inside + 1]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[at] == wanted
            ranks[inside[known]] = self.ranks[at[known]]
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.minimum.reduceat(ranks, starts)
            best = np.repeat(best, np.diff(np.append(starts, len(symbols))))
            stuck = best == NEVER
            done_symbols.append(symbols[stuck])
            done_owners.append(owner[stuck])
            chosen = (ranks == best) & ~stuck
            # Of overlapping equal pairs, as in "aaa", the first, third and so on are merged.
            spots = np.flatnonzero(chosen)
            run = np.concatenate([[True], np.diff(spots) != 1]) if len(spots) else np.zeros(0, bool)
            place = np.arange(len(spots)) - np.maximum.accumulate(np.where(run, np.arange(len(spots)), 0))
            spots = spots[place % 2 == 0]
            symbols = symbols.copy()
            symbols[spots] = self.merged[ranks[spots]]
            stay = ~stuck
            stay[spots + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        ids, owners = np.concatenate(done_symbols or [symbols]), np.concatenate(done_owners or [owner])
        order = np.argsort(owners, kind="stable")
        return ids[order], np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(lengths)))])

    def split(self, texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
        """(words of all texts in order, number of words before each text and
        in all). A special token is one word, which no other text can yield."""
        import unicodedata

        parts, whole, ends = [], [], [0]
        for text in texts:
            found = [text or ""]
            if text and self.cut and any(token in text for token in self.special):
                found = self.cut(text)
            for i, part in enumerate(found):
                if i % 2:
                    whole.append(len(parts))
                else:
                    part = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                    part = part.lower()
                parts.append(part + "\n")
            ends.append(len(parts))
        joined = "".join(parts)
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))])
        raw = np.frombuffer(joined.encode(), np.uint8)
        codes = raw if joined.isascii() else np.frombuffer(joined.encode("utf-32-le"), "<u4")
        kinds = character_kinds()[codes]
        fresh, solid = word_starts(codes, kinds), kinds != SPACE
        for part in whole:
            fresh[bounds[part] + 1:bounds[part + 1] - 1] = False
        starts = np.flatnonzero(fresh & solid)
        if codes is raw:
            data, sizes = raw[solid], solid
        else:
            width = (1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)).astype(np.uint8)
            data, sizes = raw[np.repeat(solid, width)], width * solid
        before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        return _binary(data, np.append(before[starts], len(data))), np.searchsorted(starts, bounds[ends])

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, number of ids before each text and in all)."""
        words, ends = self.split(texts)
        if len(self.words) > self.limit:
            self.forget()
        coded = words.dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.words)
        fresh = coded.dictionary.filter(pc.is_null(place))
        if len(fresh):
            ids, at = self.merge(*_parts(fresh))
            place = place.to_numpy(zero_copy_only=False)
            place[np.isnan(place)] = len(self.words) + np.arange(len(fresh))
            place = pa.array(place.astype(np.int32))
            self.words = pa.concat_arrays([self.words, fresh])
            self.word_ids = pa.concat_arrays([self.word_ids, _binary(ids.astype("<i4").view(np.uint8), at * 4)])
        own_ids = self.word_ids.take(place)
        data, at = _parts(own_ids.take(coded.indices))
        return data.view("<i4"), at[ends] // 4

    def encode(self, text: str | None) -> list[int]:
        """The ids of one text."""
        return self.encode_all([text])[0].tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens joined by spaces, as the library gives them for a
        tokenizer file without a decoder."""
        return " ".join([self.tokens[i] for i in ids])


def encoder_of(vocabulary: str) -> Encoder:
    """The encoder of this Python worker, which keeps its words from task to task.

    Tasks bring their own copies of this module, so the encoder is kept outside
    of it, in a module that the worker makes for the purpose.
    """
    kept = sys.modules.setdefault("_kept_encoder", ModuleType("_kept_encoder"))
    if getattr(kept, "vocabulary", None) != vocabulary:
        kept.vocabulary, kept.encoder = vocabulary, Encoder(vocabulary)
    return kept.encoder


def with_token_ids(docs: DataFrame, vocabulary: str, column: str = "token_ids") -> DataFrame:
    """`docs` with the ids of each whole text as array<int>. Null and empty
    texts have none."""

    def start() -> Callable[[pa.RecordBatch], list]:
        encoder = encoder_of(vocabulary)

        def encode(batch: pa.RecordBatch) -> list:
            ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for rows, _, _ in pieces([batch]):
                own, ends = encoder.encode_all(rows.column("text").to_pylist())
                ids.append(own)
                counts.append(np.diff(ends))
            ends = np.cumsum(np.concatenate(counts)).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))]

        return encode

    return with_computed(docs, f"{column} array<int>", start)


def with_round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """`docs` with the number of ids of each text, the SHA-256 of the ids in
    decimal, joined by spaces, and that of the text they decode to."""

    def start() -> Callable[[pa.RecordBatch], list]:
        from hashlib import sha256

        encoder = encoder_of(vocabulary)
        decimals = pa.array([b"%d " % i for i in range(encoder.size)], pa.binary())
        tokens = pa.array([encoder.decode([i]).encode() + b" " for i in range(encoder.size)], pa.binary())

        def digests(names: pa.Array, ids: np.ndarray, ends: np.ndarray) -> list[str]:
            """Of each text's names, without the space after the last."""
            data, at = _parts(names.take(pa.array(ids)))
            spans = at[ends].tolist()
            return [sha256(data[a:max(a, b - 1)]).hexdigest() for a, b in zip(spans, spans[1:])]

        def digest(batch: pa.RecordBatch) -> list:
            counts, numbers, decoded = [], [], []
            for rows, _, _ in pieces([batch]):
                ids, ends = encoder.encode_all(rows.column("text").to_pylist())
                counts += np.diff(ends).tolist()
                numbers += digests(decimals, ids, ends)
                decoded += digests(tokens, ids, ends)
            return [pa.array(counts, pa.int64()), pa.array(numbers, pa.string()), pa.array(decoded, pa.string())]

        return digest

    return with_computed(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", start)
