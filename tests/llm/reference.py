"""Plain versions of the corpus operators for small inputs."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_bytes(docs: list[tuple[int, str]], length: int) -> dict[int, bytes]:
    """Per document a byte of 1 for each of its bytes in an earlier string."""
    seen, out = set(), {}
    for number, text in sorted(docs):
        raw = text.encode()
        marks = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                marks[i:i + length] = b"\1" * length
            seen.add(raw[i:i + length])
        out[number] = bytes(marks)
    return out


def repeated_words(text: str, window: int = 8) -> int:
    words = WORD.findall(text)
    spans = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
    counts = Counter(spans)
    return len({j for i, s in enumerate(spans) if counts[s] > 1 for j in range(i, i + window)})


def near_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    """The smallest id reachable over fingerprints that differ in few bits."""
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def benchmark_words(text: str, items: dict[str, str], window: int = 13) -> tuple[int, int, set[str]]:
    """(words, words in a window, items found) of one text."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t))
    words, hit, found = split(text), set(), set()
    for name, item in items.items():
        of = split(item)
        for i in range(max(1, len(of) - window + 1) if of else 0):
            part = of[i:i + window]
            for j in range(len(words) - len(part) + 1):
                if words[j:j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    found.add(name)
    return len(words), len(hit), found
