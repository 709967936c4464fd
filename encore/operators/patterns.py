"""Rules and sequences in what customers buy, beyond pairs.

Both searches grow patterns only from frequent shorter ones. Limits on support
and confidence are compared exactly: a share such as 0.001 is taken as the
decimal number it is written as.
"""

from __future__ import annotations

import json
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import half_up_ratio, to_double
from encore.operators.catalog import sales_lines
from encore.sources.scratch import stored
from encore.sources.store import StoreTables

RULE_SCHEMA = "antecedent array<bigint>, consequent bigint, basket_count bigint, confidence double, lift double"


def _least_count(share: float, total: int) -> int:
    """The smallest whole number that is at least `share` of `total`, 1 or more."""
    return max(1, -(-Fraction(str(share)) * total // 1))


def artist_basket_rules(db: StoreTables, min_support: float = 0.001, min_confidence: float = 0.2) -> DataFrame:
    """Artists that customers add to a basket that holds certain others.

    One row per rule (a set of one or more artists, and one more artist) whose
    artists share at least `min_support` of all baskets, and at least
    `min_confidence` of the baskets that hold the set. A basket is an invoice's
    distinct artists. Spark's distributed FP-growth finds the frequent sets.
    """
    baskets = stored(sales_lines(db).groupBy("invoice_id").agg(F.collect_set("artist_id").alias("items")).select("items"), "baskets")
    total = baskets.count()
    if not total:
        return baskets.sparkSession.createDataFrame([], RULE_SCHEMA)
    # Half a basket less than the least count, and a hair less confidence, so that no rounding drops a rule; the exact
    # limits follow. Counts are whole numbers, so they can be read back from their ratios.
    least, share = _least_count(min_support, total), Fraction(str(min_confidence))
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total, minConfidence=max(0.0, min_confidence * (1 - 1e-9))).fit(baskets)
    count = F.round(F.col("support") * total).cast("long")
    rules = model.associationRules.withColumn("basket_count", count).withColumn(
        "_holding", F.round(F.col("basket_count") / F.col("confidence")).cast("long"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    confident = whole("basket_count") * share.denominator >= whole("_holding") * share.numerator
    return rules.where((F.col("basket_count") >= least) & confident).select(
        F.sort_array("antecedent").alias("antecedent"), F.get("consequent", F.lit(0)).alias("consequent"), "basket_count", "confidence", "lift")


def _genre_days(db: StoreTables) -> DataFrame:
    """(customer_id, bought): per customer an entry for each genre they bought,
    with its purchase days in order."""
    genres = db.track.join(db.genre.select("genre_id"), "genre_id", "left_semi").select("track_id", "genre_id")
    invoices = db.invoice.select("invoice_id", "customer_id", F.to_date("invoice_date").alias("day"))
    lines = db.invoice_line.select("invoice_id", "track_id").join(invoices, "invoice_id").join(genres, "track_id")
    days = lines.groupBy("customer_id", "genre_id").agg(F.sort_array(F.collect_set("day")).alias("days"))
    return days.groupBy("customer_id").agg(F.collect_list(F.struct("genre_id", "days")).alias("bought"))


def _next_days(profiles: DataFrame, genres: list[int]) -> DataFrame:
    """(next_days): per customer an array for each of their purchase days, numbered
    from 1, and first one for the time before. It holds for each of `genres` the
    number of the first later day on which they bought it, or NULL. That day is
    the only one needed, as it leaves the most room for what follows."""
    own = lambda g: F.get(F.filter("bought", lambda b: b["genre_id"] == g), F.lit(0))["days"]
    days = profiles.select(F.array_sort(F.array_distinct(F.flatten(F.transform("bought", lambda b: b["days"])))).alias("all_days"),
                           F.transform(F.array(*map(F.lit, genres)), own).alias("genre_days"))
    later = lambda n: lambda d: (n == 0) | (d > F.get("all_days", n - 1))
    number = lambda n: lambda own_days: F.array_position("all_days", F.get(F.filter(own_days, later(n)), F.lit(0))).cast("int")
    return days.select(F.transform(F.sequence(F.lit(0), F.size("all_days")), lambda n: F.transform("genre_days", number(n))).alias("next_days"))


def _longer(sequences: list[tuple[int, ...]], genres: int) -> list[tuple[int, ...]]:
    """Sequences with one more genre that can be frequent, as they are without their first genre."""
    known = set(sequences)
    return [(*s, g) for s in sequences for g in range(genres) if g not in s and (not s or (*s[1:], g) in known)]


def _follow(followed: DataFrame, carried: list[tuple[int, ...]], longer: list[tuple[int, ...]]) -> DataFrame:
    """The customers with those of the `longer` sequences that they follow, each
    with the day on which it is complete. They come with the places in
    `carried` of those they followed so far."""
    onward = {s: [] for s in carried}
    for place, s in enumerate(longer):
        onward[s[:-1]].append({"genre": s[-1], "place": place})
    steps = F.from_json(F.lit(json.dumps([onward[s] for s in carried])), "array<array<struct<genre:int,place:int>>>")
    reached = lambda f: F.transform(F.get(steps, f["place"]), lambda o: F.struct(
        o["place"].alias("place"), F.get(F.get("next_days", f["day"]), o["genre"]).alias("day")))
    return followed.select("next_days", F.filter(F.flatten(F.transform("followed", reached)), lambda f: f["day"].isNotNull()).alias("followed"))


def genre_purchase_sequences(db: StoreTables, min_support: float = 0.2) -> DataFrame:
    """Orders in which at least `min_support` of the customers bought different
    genres, each on a later day than the one before.

    `next_percent` is the share of those who followed the sequence up to its
    last genre and then bought that too. Sequences grow by one genre at a time.
    A customer is one row that carries the frequent sequences they follow, so
    customers never move between tasks. Only the frequent sequences and their
    counts are gathered; their number depends on the genres, not on customers.
    """
    profiles = stored(_genre_days(db), "genre-days")
    spark, least = profiles.sparkSession, _least_count(min_support, profiles.count())
    buyers = profiles.select(F.explode("bought.genre_id").alias("genre_id")).groupBy("genre_id").agg(F.count(F.lit(1)).alias("n"))
    genres = sorted(r.genre_id for r in buyers.where(F.col("n") >= least).collect())
    nothing = F.array(F.struct(F.lit(0).alias("place"), F.lit(0).alias("day")))
    followed = _next_days(profiles, genres).withColumn("followed", nothing) if genres else None
    carried, before, found = [()], {(): 0}, []
    while longer := _longer([*before], len(genres)):
        followed = stored(_follow(followed, carried, longer), "followed")
        counts = followed.select(F.explode("followed.place").alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("n"))
        frequent = {longer[r.place]: r.n for r in counts.where(F.col("n") >= least).collect()}
        found += [([genres[g] for g in s], n, before[s[:-1]]) for s, n in frequent.items() if len(s) > 1]
        carried, before = longer, frequent
    rows = spark.createDataFrame(found, "genre_ids array<bigint>, customer_count bigint, _followed bigint")
    return rows.select("genre_ids", "customer_count", to_double(
        half_up_ratio(F.col("customer_count") * 100, F.col("_followed"), 2, scale=0)).alias("next_percent"))
