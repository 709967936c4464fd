"""Mixing the sources of a corpus to target weights.

Each source gets words in proportion to its weight, but none is repeated more
than a set number of times: a source whose share is above that is clamped to
it, and the excess goes to the others by weight until none is above. What a
source gets is then its texts a whole number of times, plus a seeded sample of
them once more.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.models import numbered
from encore.sources.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a source from which a sample is put together.
PARTS = 1024
ADDED = ("source_size", "target", "whole", "part")


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """`sources` with `weight`: the given weights in turn, over and over, by
    the code-point order of `source`, null last."""
    key = F.struct(F.col("source").isNull().alias("missing"), "source")
    places = numbered(sources.select(key.alias("key")), "key", "place")
    listed = F.array(*[F.lit(float(w)) for w in weights])
    given = places.select(F.col("key.source").alias("_source"),
                          F.get(listed, F.col("place") % len(weights)).alias("weight"))
    return sources.join(given, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def with_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """(source, source_size, weight) rows with `target`, their part of `total`.

    No target exceeds `max_epochs` times the source's size; if all sources
    reach that, their targets stay below `total` together. Every turn of the
    loop clamps the sources that are above at the present level of target per
    weight, and raises the level for the rest; it needs a handful of turns.
    """
    most = F.col("source_size") * float(max_epochs)
    level, clamped = 0.0, -1
    while True:
        above = most <= F.col("weight") * level
        n, held, weight = sources.agg(
            F.count_if(above), F.coalesce(F.sum(F.when(above, most)), F.lit(0.0)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if n == clamped:
            break
        clamped, level = n, (total - held) / weight if weight else math.inf
    return sources.withColumn("target", F.when(most <= F.col("weight") * level, most).otherwise(F.col("weight") * level))


def mixed(rows: DataFrame, weights: Sequence[float], share: float, max_epochs: float = 2.0,
          id_column: str = "doc_id", seed: int = 42) -> DataFrame:
    """`rows` (id, source, size) with how often the mix repeats each text.

    The mix holds `share` times the words of all rows. Added are `source_size`
    and `target` of the row's source, `whole`, the times that the text is taken
    whole, and `part`, the words taken of it once more. Columns of these names
    are replaced, all others kept.

    The sample goes by a hash of the id, so it is the same in every run. The
    rows of a source fall into parts by that hash; as many parts as fit are
    taken once more, and of the next part the same fraction of every text. A
    source so comes within a few words of its target however large its texts
    are, and within a word for each row if many rows share an id. Sources of no words get none; a null
    source is a source like others.
    """
    rows = rows.drop(*ADDED)
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(PARTS))
    parts = stored(rows.groupBy("source", place.alias("place")).agg(F.sum("size").alias("held")), "source-parts")
    sources = stored(parts.groupBy("source").agg(F.sum("held").alias("source_size")), "sources")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    targets = with_targets(stored(cyclic_weights(sources, weights), "weights"), total, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("long"))
    targets = stored(targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "targets")

    named = targets.select(F.col("source").alias("_source"), "rest")
    before = F.sum("held").over(Window.partitionBy("source").orderBy("place")) - F.col("held")
    cuts = (
        parts.withColumn("before", before).join(named, F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("held")))
        .select("_source", F.col("place").alias("_cut"), ((F.col("rest") - F.col("before")) / F.col("held")).alias("_fraction"))
    )
    last = targets.select(F.col("source").alias("_of"), *[F.col(c).alias(f"_{c}") for c in ("source_size", "target", "whole")])
    per_source = last.join(cuts, F.col("_of").eqNullSafe(F.col("_source")), "left")
    # A fraction of a word is rounded up or down by chance, which the hash decides too.
    chance = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_column)), F.lit(1 << 20)) / float(1 << 20)
    part = (
        F.when(place < F.col("_cut"), F.col("size"))
        .when(place == F.col("_cut"), F.least(F.col("size"), F.floor(F.col("size") * F.col("_fraction") + chance)))
        .otherwise(0).cast("long")
    )
    found = rows.join(per_source, F.col("source").eqNullSafe(F.col("_of")))
    return found.select(*[F.col(c) for c in rows.columns], F.col("_source_size").alias("source_size"),
                        F.col("_target").alias("target"), F.col("_whole").alias("whole"), part.alias("part"))


def repeated_texts(found: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: a row for every repetition of every text of `mixed`. The
    last one holds only the first `part` words of a text taken in part."""
    copies = F.col("whole") + (F.col("part") > 0).cast("long")
    rows = found.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    words = F.regexp_extract_all(F.col(text), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.array_join(F.slice(words, F.lit(1), F.col("part").cast("int")), "")
    partial = (F.col("_copy") > F.col("whole")) & (F.col("part") < F.col("size"))
    return rows.withColumn(text, F.when(partial, cut).otherwise(F.col(text))).drop("_copy", *ADDED)
