"""Approximate summaries with stated error bounds.

All three are single aggregations with mergeable per-partition states:
HyperLogLog++ registers for distinct buyers, a Greenwald-Khanna summary for
quantiles, and per-track counts for heavy hitters. None collects values in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.store import StoreTables

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_monthly_distinct_buyers(db: StoreTables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per calendar month with invoices.

    HyperLogLog++ with a 1% relative standard deviation: a 5% error is five
    standard deviations away.
    """
    return db.invoice.groupBy(
        F.year("invoice_date").alias("purchase_year"), F.month("invoice_date").alias("purchase_month")
    ).agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers"))


def invoice_total_quantiles(db: StoreTables, probabilities=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of header totals, rank error at most N/accuracy.

    One row per probability; no rows for an empty table.
    """
    probs = list(probabilities)
    q = db.invoice.agg(F.percentile_approx("total", probs, accuracy).alias("_q"))
    return q.filter(F.col("_q").isNotNull()).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("total_quantile")))
    ).select(F.col("p").cast("double").alias("p"), F.col("total_quantile").cast("decimal(12,2)").alias("total_quantile"))


def heavy_hitter_tracks(db: StoreTables, share: float = 0.01) -> DataFrame:
    """Tracks on at least `share` of all invoice lines, with their line counts.

    Counts come from a map-side combined aggregation and are exact, which is
    within any tolerance; the total is a scalar subquery.
    """
    total = db.invoice_line.agg(F.count(F.lit(1))).scalar()
    counts = db.invoice_line.groupBy("track_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.filter(F.col("approx_lines") >= F.lit(share) * total)


# ---------------------------------------------------------------- stored summaries of months

#: A month's summary lists the tracks on more than this share of its lines, so it has less than 2,000 of them.
LISTED_SHARE = 0.0005
#: log2 of the registers of a buyers' sketch: a standard error of 0.8% in 16 KB or less.
BUYER_REGISTERS = 14


def month_summaries(db: StoreTables) -> DataFrame:
    """(month, buyers, n_lines, tracks): one small row per calendar month with
    invoices. `buyers` is a HyperLogLog sketch of its customers; `tracks` counts
    the lines of each track on more than LISTED_SHARE of the month's lines."""
    month = F.trunc("invoice_date", "month").alias("month")
    buyers = db.invoice.groupBy(month).agg(F.hll_sketch_agg("customer_id", BUYER_REGISTERS).alias("buyers"))
    dated = db.invoice_line.select("invoice_id", "track_id").join(db.invoice.select("invoice_id", month), "invoice_id")
    counts = dated.groupBy("month", "track_id").agg(F.count(F.lit(1)).alias("lines"))
    totals = counts.groupBy("month").agg(F.sum("lines").alias("n_lines"))
    listed = counts.join(totals, "month").where(F.col("lines") > LISTED_SHARE * F.col("n_lines")).groupBy("month").agg(
        F.collect_list(F.struct("track_id", "lines")).alias("tracks"))
    return buyers.join(totals, "month", "left").join(listed, "month", "left").select(
        "month", "buyers", F.coalesce("n_lines", F.lit(0).cast("long")).alias("n_lines"),
        F.coalesce("tracks", F.array().cast("array<struct<track_id:bigint,lines:bigint>>")).alias("tracks"))


def period_activity(summaries: DataFrame, share: float = 0.01) -> DataFrame:
    """Months, quarters and years from month summaries alone: estimated distinct
    buyers, and the tracks on at least `share` of the lines.

    What the months left unlisted is below LISTED_SHARE of a period's lines for
    each track, so counts are too low by less than that. The limit is lowered by
    as much: no track on `share` of the lines is missed, and none is listed that
    is on less than `share` minus LISTED_SHARE of them.
    """
    starts = F.array(*[F.struct(F.trunc("month", unit).alias("period_start"), F.lit(n).alias("period_months"))
                       for unit, n in (("month", 1), ("quarter", 3), ("year", 12))])
    rows = summaries.select("*", F.inline(starts))
    keys = ["period_start", "period_months"]
    totals = rows.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("approx_buyers"),
                                     F.sum("n_lines").alias("n_lines"))
    tracks = rows.select(*keys, F.inline("tracks")).groupBy(*keys, "track_id").agg(F.sum("lines").alias("approx_lines"))
    frequent = tracks.join(totals.select(*keys, "n_lines"), keys).where(
        F.col("approx_lines") >= (share - LISTED_SHARE) * F.col("n_lines")).groupBy(*keys).agg(
        F.collect_list(F.struct("track_id", "approx_lines")).alias("frequent_tracks"))
    return totals.join(frequent, keys, "left").select(
        *keys, "approx_buyers",
        F.coalesce("frequent_tracks", F.array().cast("array<struct<track_id:bigint,approx_lines:bigint>>")).alias("frequent_tracks"))
