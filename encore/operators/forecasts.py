"""Forecast of each customer's spend over the coming year.

Most customers buy rarely and at random, a few buy all the time, and some have
left. How often a customer has bought per year and how long ago they last did
tell these apart. Customers are put into bands of both, and what customers of
the same bands spent in the year after an earlier date, all of it known by now,
is the forecast: the median, since it keeps the sum of absolute errors lowest.
Learning is one aggregation whose result has a few hundred rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import money_sum
from encore.sources.store import StoreTables

#: Customers that a pair of bands needs to speak for itself; below that, all with the same time since the last purchase do.
MIN_CUSTOMERS = 20


def _year_before(day: dt.date) -> dt.date:
    """The same day a year earlier; 29 February goes to 28 February."""
    return day.replace(year=day.year - 1, day=28) if (day.month, day.day) == (2, 29) else day.replace(year=day.year - 1)


def _spend(invoices: DataFrame, after: dt.date, until: Column) -> DataFrame:
    """(customer_id, spend) over the days after one date, up to another."""
    days = invoices.where((F.col("day") > F.lit(after)) & (F.col("day") <= until))
    return days.groupBy("customer_id").agg(money_sum("total").alias("spend"))


def purchase_bands(invoices: DataFrame, as_of: dt.date, first_day: dt.date) -> DataFrame:
    """(customer_id, rate_band, gap_band) as of a date: purchases per year since
    the store's first day, and months since the last purchase, in steps that
    widen with the value."""
    years = max(1.0, (as_of - first_day).days / 365.25)
    known = invoices.where(F.col("day") <= F.lit(as_of)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("day").alias("last"))
    months = F.datediff(F.lit(as_of), "last") / 30.0
    return known.select("customer_id", F.floor(2 * F.log2(F.col("n") / years)).alias("rate_band"),
                        F.floor(F.log2(1 + months)).alias("gap_band"))


def customer_value_forecast(db: StoreTables, as_of: dt.date | None = None) -> DataFrame:
    """Per customer who bought by `as_of`: the spend forecast for the year after
    it, and what they did spend then.

    `as_of` is a year before the latest invoice by default, so that the forecast
    can be scored. Everything is learned from invoices up to `as_of`. If nobody
    had bought a year earlier there is nothing to learn from, and the last
    year's spend is forecast again.
    """
    invoices = db.invoice.select("customer_id", F.to_date("invoice_date").alias("day"), "total")
    first, last = invoices.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return invoices.select("customer_id", F.lit(0.0).alias("predicted_spend"), F.col("total").cast("decimal(38,2)").alias("actual_spend"))
    as_of = as_of or _year_before(last)
    earlier = _year_before(as_of)

    spent = _spend(invoices, earlier, F.lit(as_of))
    lessons = purchase_bands(invoices, earlier, first).join(spent, "customer_id", "left").withColumn(
        "spend", F.coalesce(F.col("spend").cast("double"), F.lit(0.0)))
    median = F.percentile_approx("spend", 0.5, 10_000)
    by_both = lessons.groupBy("rate_band", "gap_band").agg(F.count(F.lit(1)).alias("n"), median.alias("both"))
    by_gap = lessons.groupBy("gap_band").agg(median.alias("gap"))

    now = purchase_bands(invoices, as_of, first).join(spent, "customer_id", "left")
    learned = now.join(by_both.where(F.col("n") >= MIN_CUSTOMERS).drop("n"), ["rate_band", "gap_band"], "left").join(by_gap, "gap_band", "left")
    predicted = F.coalesce("both", "gap", F.col("spend").cast("double"), F.lit(0.0))
    actual = _spend(invoices, as_of, F.add_months(F.lit(as_of), 12)).withColumnRenamed("spend", "actual_spend")
    return learned.select("customer_id", F.greatest(predicted, F.lit(0.0)).alias("predicted_spend")).join(
        actual, "customer_id", "left").select(
        "customer_id", "predicted_spend", F.coalesce("actual_spend", F.lit(0).cast("decimal(38,2)")).alias("actual_spend"))
