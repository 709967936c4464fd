"""Learned customer models on Spark MLlib: behavioural segments (k-means),
track recommendations (implicit-feedback ALS) and churn propensity
(logistic regression on labels derived from purchase history).

Training runs as distributed MLlib jobs; features are built with the same
exact aggregations as the reports, and nothing is collected but model
parameters and a handful of bucket numbers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import complete_months, plus_one_year
from encore.operators.habits import baskets, habit_measures
from encore.session import checkpoint_root
from encore.sources.scratch import stored
from encore.sources.store import StoreTables

HABIT_FEATURES = ["frequency", "avg_basket_size", "avg_amount"]


# ---------------------------------------------------------------- k-means segments


def customer_habit_features(db: StoreTables) -> DataFrame:
    h = habit_measures(baskets(db), ["customer_id"])
    return h.select("customer_id", *[F.col(c).cast("double").alias(c) for c in HABIT_FEATURES])


def fit_customer_kmeans(db: StoreTables, k: int = 4, seed: int = 42, max_iter: int = 20):
    """Fit standardised k-means on frequency, basket size and spend.
    Returns (fitted pipeline or None without customers, features). The
    features are written once, for the passes of the fit and for scoring."""
    feats = stored(customer_habit_features(db), "habit-features")
    if feats.isEmpty():
        return None, feats
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=HABIT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed, maxIter=max_iter),
    ])
    return pipe.fit(feats), feats


def customer_kmeans_segments(db: StoreTables, k: int = 4, seed: int = 42) -> DataFrame:
    """Each buying customer's cluster among k behavioural segments."""
    model, feats = fit_customer_kmeans(db, k, seed)
    placed = model.transform(feats) if model else feats.withColumn("segment", F.lit(0))
    return placed.select("customer_id", *HABIT_FEATURES, F.col("segment").cast("int").alias("segment"))


# ---------------------------------------------------------------- recommendations


def purchase_strength(db: StoreTables) -> DataFrame:
    """Units bought per (customer, existing track) over all invoices."""
    lines = db.invoice_line.select("invoice_id", "track_id", "quantity").join(
        db.invoice.select("invoice_id", "customer_id"), "invoice_id"
    ).join(db.track.select("track_id"), "track_id", "left_semi")
    return lines.groupBy("customer_id", "track_id").agg(F.sum("quantity").cast("float").alias("strength"))


def numbered(ids: DataFrame, col: str, out: str) -> DataFrame:
    """(id, int number) of every distinct id, counted from 0 in ascending order.

    Ranges of ids are numbered task by task and shifted by the sizes of the
    ranges before them. The rows are in shared storage before they get their
    numbers, so a repeated task can't change them.
    """
    ranged = ids.select(col).distinct().repartitionByRange(col).sortWithinPartitions(col)
    placed = stored(ranged.select(col, F.spark_partition_id().alias("_part"),
                                  F.monotonically_increasing_id().alias("_place")), "numbers")
    ranges = placed.groupBy("_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = ranges.select("_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(shifts, "_part").select(col, (F.col("_place") + F.col("_shift")).cast("int").alias(out))


RECOMMENDATION_SCHEMA = "customer_id bigint, track_id bigint, score double, rank int"


def track_recommendations(db: StoreTables, n: int = 10, rank: int = 16, reg: float = 0.05, alpha: float = 20.0,
                          seed: int = 42, clusters: int = 8, own_weight: float = 0.5) -> DataFrame:
    """Top-n tracks per customer among tracks they have not bought.

    An implicit-feedback ALS model describes customers by what they buy, and
    k-means groups those descriptions. A track's score in a cluster mixes its
    share of the cluster's buyers (`own_weight`) with its share of all buyers.
    A customer who bought b tracks needs no more than the n + b best of their
    cluster, so each cluster keeps only as many as the busiest customer could
    need, and customers are offered the places they left free. The work grows
    with customers and purchases, not with their product.
    """
    strength = stored(purchase_strength(db), "purchases")
    if strength.isEmpty():
        return strength.sparkSession.createDataFrame([], RECOMMENDATION_SCHEMA)
    users, items = stored(numbered(strength, "customer_id", "_u"), "users"), numbered(strength, "track_id", "_i")
    data = strength.join(users, "customer_id").join(items, "track_id").select("_u", "_i", "strength")
    # Iterations checkpoint their factors to the shared checkpoint folder, so
    # a lost executor costs a few iterations, not the whole lineage.
    checkpoint_root(strength.sparkSession)
    als = ALS(userCol="_u", itemCol="_i", ratingCol="strength", implicitPrefs=True, rank=rank, regParam=reg,
              alpha=alpha, seed=seed, nonnegative=True, coldStartStrategy="drop", maxIter=10,
              checkpointInterval=4)
    factors = als.fit(data).userFactors.select(F.col("id").alias("_u"), array_to_vector("features").alias("_f"))
    unit = Normalizer(inputCol="_f", outputCol="_n").transform(factors)
    groups = KMeans(featuresCol="_n", predictionCol="_c", k=clusters, seed=seed).fit(unit).transform(unit)
    members = stored(groups.join(users, "_u").select("customer_id", "_c"), "clusters")

    bought = strength.join(members, "customer_id").select("customer_id", "_c", "track_id")
    # At most `clusters` rows.
    sizes = F.broadcast(members.groupBy("_c").agg(F.count(F.lit(1)).alias("_size")))
    buyers = members.agg(F.count(F.lit(1))).scalar()
    # Every cluster ranks every track that sold, in it or elsewhere: tracks times the fixed number of clusters.
    sold = bought.groupBy("track_id").agg(
        (F.count(F.lit(1)) / buyers).alias("_all"),
        F.array(*(F.count_if(F.col("_c") == c) for c in range(clusters))).alias("_own"))
    every = sold.select("track_id", "_all", F.posexplode("_own").alias("_c", "_own")).join(sizes, "_c", "left")
    scores = every.select("_c", "track_id", (
        own_weight * F.coalesce(F.col("_own") / F.col("_size"), F.lit(0.0)) + (1 - own_weight) * F.col("_all")).alias("score"))
    most = strength.groupBy("customer_id").count().agg(F.max("count")).first()[0]
    best = Window.partitionBy("_c").orderBy(F.desc("score"), "track_id")
    ranked = stored(scores.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= n + most), "rankings")

    # Of the first n + k places, a customer who bought k of the ranked tracks has at least n left.
    met = bought.join(ranked.select("_c", "track_id", "_place"), ["_c", "track_id"], "left")
    taken = met.groupBy("customer_id", "_c").agg(F.collect_list("_place").alias("_taken"))
    free = F.array_except(F.sequence(F.lit(1), F.size("_taken") + n), "_taken")
    offered = taken.select("customer_id", "_c", F.posexplode(F.slice(free, 1, n)).alias("_before", "_place"))
    return offered.join(ranked, ["_c", "_place"]).select(
        "customer_id", "track_id", "score", (F.col("_before") + 1).alias("rank"))


# ---------------------------------------------------------------- churn propensity

CHURN_FEATURES = ["recency_days", "purchases", "tenure_months", "avg_amount", "avg_basket_size", "active_days"]


def _purchase_days(db: StoreTables) -> DataFrame:
    """(customer, purchase day, day's header total and lines) for patrons."""
    b = baskets(db).join(db.patron.select("customer_id"), "customer_id", "left_semi")
    inv = db.invoice.select("invoice_id", "customer_id", "invoice_date", "total") \
        .join(db.patron.select("customer_id"), "customer_id", "left_semi")
    lines = b.select("invoice_id", "total_track")
    return inv.join(lines, "invoice_id", "left").select(
        "customer_id", F.to_date("invoice_date").alias("day"), "total",
        F.coalesce(F.col("total_track"), F.lit(0)).alias("lines"),
    )


def churn_features(days: DataFrame, cutoff, end) -> DataFrame:
    """Features as of `cutoff` for customers still active then (last purchase
    within a year before it), and the label: their last purchase up to the
    cutoff lapses (one year passes before the next purchase or the data end)."""
    before = days.filter(F.col("day") <= cutoff)
    agg = before.groupBy("customer_id").agg(
        F.min("day").alias("_first"), F.max("day").alias("_last"), F.count(F.lit(1)).alias("purchases"),
        F.avg("total").cast("double").alias("avg_amount"), F.avg("lines").cast("double").alias("avg_basket_size"),
        F.count_distinct("day").alias("active_days"),
    ).filter(plus_one_year("_last") > cutoff)
    after = days.filter(F.col("day") > cutoff).groupBy("customer_id").agg(F.min("day").alias("_next"))
    feats = agg.join(after, "customer_id", "left").select(
        "customer_id",
        F.datediff(F.lit(cutoff), F.col("_last")).cast("double").alias("recency_days"),
        F.col("purchases").cast("double").alias("purchases"),
        (complete_months("_first", F.lit(cutoff)) + 1).cast("double").alias("tenure_months"),
        "avg_amount", "avg_basket_size", F.col("active_days").cast("double").alias("active_days"),
        (plus_one_year("_last") < F.coalesce(F.col("_next"), F.lit(end))).cast("double").alias("label"),
    )
    return feats


def fit_churn_model(days: DataFrame, end):
    """Train on features as of one year before the data end, where the next
    year's outcome is fully observed. Returns (model or None without such
    customers, training features)."""
    train = stored(churn_features(days, F.add_months(F.lit(end), -12), end), "churn-features")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.01, maxIter=50),
    ])
    return None if train.isEmpty() else pipe.fit(train), train


def purchase_days(db: StoreTables):
    """The purchases by day, written once for all steps, and the last day."""
    days = stored(_purchase_days(db), "purchase-days")
    return days, days.agg(F.max("day")).first()[0]


def churn_propensity(db: StoreTables) -> DataFrame:
    """Probability that each currently active customer churns within the next
    year, scored as of the data end by a model trained one year earlier.
    Without a training history (no customer active a year before the end)
    there is nothing to learn from, and no rows are returned."""
    days, end = purchase_days(db)
    empty = days.sparkSession.createDataFrame(
        [], "customer_id bigint, " + ", ".join(f"{c} double" for c in CHURN_FEATURES) + ", churn_probability double"
    )
    model = fit_churn_model(days, end)[0] if end else None
    if model is None:
        return empty
    scored = model.transform(churn_features(days, F.lit(end), end))
    return scored.select(
        "customer_id", *CHURN_FEATURES,
        vector_to_array("probability").getItem(1).alias("churn_probability"),
    ).select(*empty.columns)
