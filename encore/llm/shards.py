"""Assignment of records to weighted shards by rendezvous hashing.

Every shard bids for every record with a hash of the record's key and the
shard's number, scaled by the shard's weight; the highest bid wins. A record
therefore moves only if a new shard outbids its present one, or if its own
shard goes. No table of assignments is kept and no data is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column | Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) of each key. A shard gets records in
    proportion to its weight; one of weight 0 gets none. Null keys share one
    shard."""
    keys = [key] if isinstance(key, Column) else list(key)
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")
    bids = []
    for shard, weight in enumerate(weights):
        if weight:
            # The upper 53 bits of the hash as a number strictly between 0 and 1.
            uniform = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
            bids.append(F.struct((-F.lit(float(weight)) / F.log(uniform)).alias("bid"), F.lit(shard).alias("shard")))
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def with_slots(rows: DataFrame, shard: str, order: Sequence[str], rows_per_part: int = 50_000) -> DataFrame:
    """`rows` with a column `slot`: their places in their shard, from 0
    without gaps.

    A shard can hold more rows than one task should sort, so it is cut into
    parts by a hash of the ordering columns. Rows are numbered within a part,
    and the sizes of the parts before it are added. Rows equal in all of
    `order` may swap their slots.
    """
    parts = max(1, rows.count() // rows_per_part)
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parted.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(F.col(shard).alias("_shard"), F.col("_part").alias("_of"),
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*order)) - 1
    numbered = parted.withColumn("_place", place)
    joined = numbered.join(offsets, (F.col(shard) == F.col("_shard")) & (F.col("_part") == F.col("_of")))
    return joined.withColumn("slot", F.col("_before") + F.col("_place")).select(*rows.columns, "slot")


def sharded(docs: DataFrame, shards: int | Sequence[float] = 24, id_column: str = "doc_id") -> DataFrame:
    """(id, size, text_crc32, shard, slot, grown_shard) of each document.

    `shards` is a number of equal shards or a list of weights; `grown_shard`
    is the shard with one more of mean weight. `size` is the text's UTF-8
    bytes plus 8 for its id. Null texts count as empty; rows with a null id
    share a shard, as rows with the same id do.
    """
    weights = [1.0] * shards if isinstance(shards, int) else list(shards)
    grown = [*weights, sum(weights) / len(weights)]
    whole = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"), (F.octet_length(whole) + 8).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col(id_column), weights).alias("shard"),
        rendezvous_shard(F.col(id_column), grown).alias("grown_shard"),
    )
    return with_slots(rows, "shard", ["id", "text_crc32", "size"])
