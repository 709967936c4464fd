"""Near-duplicate detection by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's word
shingles. Texts whose fingerprints differ in few bits are near duplicates.

1. *Fingerprints* are computed batch by batch; only distinct ones go on, so
   a group of copies, however large, is one row.
2. *Pigeonhole blocks*: a fingerprint is split into `max_bits + 2` blocks.
   Two that differ in at most `max_bits` bits agree in two whole blocks at
   least, so only fingerprints that meet another one on a pair of blocks can
   have partners. The others are done.
3. *Links*: two values at distance 2 share a value at distance 1 from both.
   Each candidate joins the groups of itself and of its 64 one-bit
   neighbours; a group has at most 65 members, each is linked to the smallest
   one and the distance of every link is verified. No pairs are listed, yet
   every close pair is connected.
4. *Components* of the links by label propagation with pointer jumping.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.arrow_rows import with_computed
from encore.sources.scratch import stored

BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text (see `fingerprints`)."""
    import xxhash

    words = (text or "").encode().lower().split()
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    elif words:
        shingles = (b" ".join(words),)
    else:
        return 0
    hashed = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], ">u8")
    each = hashed.view(np.uint8).reshape(-1, 8)
    if len(each) < 2000:
        ones = np.unpackbits(each, axis=1).sum(axis=0, dtype=np.int64)
    else:
        ones = np.concatenate([np.bincount(each[:, i], minlength=256) @ BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(each)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id") -> DataFrame:
    """(id, fp): the fingerprint of each whole text as a signed long.

    A-Z count as lower case, words are runs of other characters than ASCII
    white space, shingles are joined by one space and hashed with XXH64 (seed
    42). A bit is set if more than half of the shingles set it. Texts of fewer
    words are one shingle; null, empty and blank texts have fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in b.column(1)), np.uint64, len(b))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fp.view(np.int64))], ["id", "fp"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), "text").mapInArrow(run, f"id {kind}, fp long")


def _block_keys(max_bits: int) -> list:
    """One key for each pair of blocks: its number and the bits of both."""
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, (a, b) in enumerate(combinations(masks, 2)):
        mask = a | b
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(number).alias("pair"), F.col("fp").bitwiseAND(F.lit(mask)).alias("bits")))
    return keys


def close_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b), a < b: links between distinct fingerprints `fp` that connect
    every two of them that differ in at most `max_bits` (0 to 2) bits."""
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    keyed = distinct.select("fp", F.explode(F.array(*_block_keys(max_bits))).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    candidates = keyed.join(shared.select("key"), "key", "left_semi").select("fp").distinct()
    flips = [F.lit((1 << i) - ((i == 63) << 64)) for i in range(64)]
    middles = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(x) for x in flips])
    near = candidates.select("fp", F.explode(middles).alias("middle"))
    groups = near.groupBy("middle").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    links = groups.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a < b")
    if max_bits < 2:
        # The smallest member need not be near enough to all others, so take the middle where it is one of them.
        links = groups.where(F.array_contains("fps", F.col("middle"))).select(
            F.col("middle"), F.explode("fps").alias("fp")).where("middle <> fp").select(
            F.least("middle", "fp").alias("a"), F.greatest("middle", "fp").alias("b"))
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, root): the smallest node reachable from each node over the
    undirected links (a, b). Nodes without links are left out.

    Every round hooks each root to the smallest neighbouring root and then
    halves the paths, so the rounds grow with the logarithm of the longest
    chain. Each round is written to shared storage, which also cuts lineage.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "labels")
    for _ in range(max_rounds):
        # The smallest label next to each node, offered to the node and to its present root.
        seen = edges.join(labels.select(F.col("node").alias("b"), F.col("root").alias("near")), "b")
        offers = seen.groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near")).join(labels, "node")
        offers = offers.select("node", "root", F.least("root", "near").alias("low"))
        raised = offers.select("node", "low").unionByName(offers.select(F.col("root").alias("node"), "low"))
        best = raised.groupBy("node").agg(F.min("low").alias("low"))
        jump = best.select(F.col("node").alias("low"), F.col("low").alias("next"))
        fresh = best.join(jump, "low", "left").select("node", F.least("low", "next").alias("root"))
        fresh = stored(fresh, "labels")
        changed = fresh.join(labels.withColumnRenamed("root", "old"), "node").where("root < old").limit(1).count()
        labels = fresh
        if not changed:
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """(fp, root, component) of stored rows (id, fp): the smallest fingerprint
    and the smallest id of each fingerprint's component."""
    least = marked.groupBy("fp").agg(F.min("id").alias("least"))
    roots = components(close_links(marked.select("fp").distinct(), max_bits))
    tied = least.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = tied.groupBy("root").agg(F.min("least").alias("component"))
    return tied.select("fp", "root").join(smallest, "root")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_column: str = "doc_id") -> DataFrame:
    """(id, fp, component): every row with its fingerprint and the smallest id
    reachable over links, its own included.

    A null id counts as no id: its row gets the component of the others, or
    null if there are none. Repeated rows and ids are kept.
    """
    marked = stored(fingerprints(docs, shingle_words, id_column), "fingerprints")
    return marked.join(_groups(marked, max_bits), "fp").select("id", "fp", "component")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                            id_column: str = "doc_id") -> DataFrame:
    """The rows of `docs` without near duplicates: of each component the row
    with the smallest id stays. Repeated rows leave one; a null id is the last
    choice."""

    def start():
        from pyspark import TaskContext

        task, done = TaskContext.get().partitionId() << 36, 0

        def mark(batch: pa.RecordBatch) -> list:
            nonlocal done
            texts = batch.column(batch.schema.get_field_index("text"))
            fp = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            rows = np.arange(task + done, task + done + len(texts))
            done += len(texts)
            return [fp.view(np.int64), rows]

        return mark

    numbered = stored(with_computed(docs, "_fp long, _row long", start), "numbered")
    marked = numbered.select(F.col(id_column).alias("id"), F.col("_fp").alias("fp"), "_row")
    first = F.min(F.struct(F.col("id").isNull(), "id", "_row")).alias("first")
    kept = marked.join(_groups(marked, max_bits).select("fp", "root"), "fp").groupBy("root").agg(first)
    return numbered.join(kept.select("first._row"), "_row", "left_semi").select(*docs.columns)
