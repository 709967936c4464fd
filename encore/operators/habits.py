"""Purchasing habits: baskets, frequency, basket size and spend per customer,
per tenure phase and per billing country; spend profiles and lapsed buyers.

A basket is an invoice that has at least one line. Lines are counted per
invoice before they meet the invoice header, so the join carries one row
per invoice. Per-customer figures come from hash aggregates with map-side
combining, so a customer with a huge purchase history costs no more than a
large partial aggregate; no window ever holds one customer's invoices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import (
    add_months_ts,
    complete_months,
    full_name,
    half_up_ratio,
    line_revenue,
    money_sum,
    to_double,
)
from encore.sources.store import StoreTables


def _basket_lines(db: StoreTables) -> DataFrame:
    return db.invoice_line.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("total_track"))


def baskets(db: StoreTables) -> DataFrame:
    """Invoices with lines: invoice_id, customer_id, invoice_date,
    billing_country, total_track (lines) and spending (header total)."""
    inv = db.invoice.select(
        "invoice_id", "customer_id", "invoice_date", "billing_country", F.col("total").alias("spending")
    )
    return _basket_lines(db).join(inv, "invoice_id")


def invoice_baskets(db: StoreTables) -> DataFrame:
    """One row per invoice with lines, with the customer's first such purchase."""
    b = baskets(db)
    first = b.groupBy("customer_id").agg(F.min("invoice_date").alias("first_purchase"))
    return b.join(first, "customer_id").select(
        "invoice_id", "customer_id", "invoice_date", "total_track", "spending", "first_purchase"
    )


def habit_measures(b: DataFrame, by: list[str], start: Column | None = None, end: Column | None = None) -> DataFrame:
    """Habit figures of baskets grouped by `by`, exact and half-up rounded.

    tenure = complete months from the first to the last purchase + 1;
    frequency = baskets / tenure (4 dp); avg_basket_size = mean lines and
    avg_amount = mean header total (2 dp); clv = sum of header totals.
    Values stay decimal; callers cast for output. `start`/`end` override
    the timestamps whose span defines tenure (e.g. their dates).
    """
    start = start if start is not None else F.min("invoice_date")
    end = end if end is not None else F.max("invoice_date")
    agg = b.groupBy(*by).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        start.alias("_span_start"),
        end.alias("_span_end"),
        F.sum("total_track").alias("_lines"),
        money_sum("spending").alias("clv"),
    )
    tenure = complete_months("_span_start", "_span_end") + 1
    return agg.select(
        *by,
        "invoice_count",
        "first_purchase",
        "last_purchase",
        tenure.alias("tenure"),
        half_up_ratio(F.col("invoice_count"), tenure, 4, scale=0).alias("frequency"),
        half_up_ratio(F.col("_lines"), F.col("invoice_count"), 2, scale=0).alias("avg_basket_size"),
        half_up_ratio(F.col("clv"), F.col("invoice_count"), 2, scale=2).alias("avg_amount"),
        "clv",
    )


def purchase_habits(db: StoreTables) -> DataFrame:
    """Per customer with baskets: purchases, tenure, frequency, basket size, spend."""
    h = habit_measures(baskets(db), ["customer_id"])
    return h.select(
        "customer_id", "invoice_count", "first_purchase", "last_purchase", "tenure",
        to_double(F.col("frequency")).alias("frequency"),
        to_double(F.col("avg_basket_size")).alias("avg_basket_size"),
        to_double(F.col("avg_amount")).alias("avg_amount"),
    )


def tenure_phase_habits(db: StoreTables, new_months: int = 12) -> DataFrame:
    """Habits of each customer's first `new_months` months ('new') versus
    afterwards ('old'); the month span of each phase is measured on dates."""
    b = baskets(db)
    first = b.groupBy("customer_id").agg(F.min("invoice_date").alias("_first"))
    labelled = b.join(first, "customer_id").withColumn(
        "classify",
        F.when(F.col("invoice_date") < add_months_ts("_first", new_months), F.lit("new")).otherwise(F.lit("old")),
    )
    h = habit_measures(
        labelled, ["customer_id", "classify"],
        start=F.min(F.to_date("invoice_date")), end=F.max(F.to_date("invoice_date")),
    )
    return h.select(
        "customer_id", "classify",
        to_double(F.col("frequency")).alias("frequency"),
        to_double(F.col("avg_basket_size")).alias("avg_basket_size"),
        to_double(F.col("avg_amount")).alias("avg_amount"),
    )


def country_habits(db: StoreTables) -> DataFrame:
    """Unweighted means per billing country of the per-(customer, country)
    habits, averaging the already rounded values."""
    h = habit_measures(baskets(db), ["customer_id", "billing_country"])
    agg = h.groupBy("billing_country").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("frequency").alias("_f"),
        F.sum("avg_basket_size").alias("_b"),
        F.sum("avg_amount").alias("_a"),
    )
    n = F.col("total_customers")
    return agg.select(
        "billing_country", "total_customers",
        to_double(half_up_ratio(F.col("_f"), n, 3, scale=4)).alias("country_freq"),
        to_double(half_up_ratio(F.col("_b"), n, 2, scale=2)).alias("country_basket"),
        to_double(half_up_ratio(F.col("_a"), n, 2, scale=2)).alias("country_spent"),
    )


def country_spend_profile(db: StoreTables) -> DataFrame:
    """Per home country: buying customers, mean lifetime line revenue and mean
    number of lines bought (2 dp, half-up)."""
    per_invoice = db.invoice_line.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"), money_sum(line_revenue()).alias("spent")
    )
    per_customer = (
        per_invoice.join(db.invoice.select("invoice_id", "customer_id"), "invoice_id")
        .groupBy("customer_id")
        .agg(money_sum("spent").alias("total_spent"), F.sum("lines").alias("tracks_purchased"))
    )
    with_home = per_customer.join(db.patron.select("customer_id", "country"), "customer_id")
    agg = with_home.groupBy("country").agg(
        F.count(F.lit(1)).alias("customer_count"),
        money_sum("total_spent").alias("_s"),
        F.sum("tracks_purchased").alias("_t"),
    )
    n = F.col("customer_count")
    return agg.select(
        "country", "customer_count",
        to_double(half_up_ratio(F.col("_s"), n, 2, scale=2)).alias("cust_avg_amount"),
        to_double(half_up_ratio(F.col("_t"), n, 2, scale=0)).alias("cust_avg_basket"),
    )


def multi_genre_customers(db: StoreTables, min_genres: int = 3) -> DataFrame:
    """Customers (with a patron row) who bought from at least `min_genres`
    distinct non-NULL track genres; the genre table is not consulted."""
    invoice_genres = (
        db.invoice_line.select("invoice_id", "track_id")
        .join(db.track.select("track_id", "genre_id").filter(F.col("genre_id").isNotNull()), "track_id")
        .select("invoice_id", "genre_id")
        .distinct()
    )
    customer_genres = (
        invoice_genres.join(db.invoice.select("invoice_id", "customer_id"), "invoice_id")
        .select("customer_id", "genre_id")
        .distinct()
    )
    counts = customer_genres.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_g"))
    keep = counts.filter(F.col("_g") >= min_genres).select("customer_id")
    return keep.join(db.patron.select("customer_id", full_name().alias("full_name")), "customer_id")


def lapsed_customers(db: StoreTables, months: int = 3) -> DataFrame:
    """Customers whose last purchase + `months` is strictly before the latest
    purchase in the data (both over invoices with a patron row).

    The last purchase is aggregated per customer before meeting the patron
    table; the end of the data is the maximum over those customers.
    """
    last = db.invoice.groupBy("customer_id").agg(F.max("invoice_date").alias("_last"))
    known = last.join(db.patron.select("customer_id", full_name().alias("full_name")), "customer_id")
    end = known.agg(F.max("_last")).scalar()
    return known.filter(add_months_ts("_last", months) < end).select("customer_id", "full_name")


def customer_country_moves(db: StoreTables) -> DataFrame:
    """Customers billed in more than one non-NULL billing country: how many,
    and the country and time of their first and last such invoice in
    (invoice_date, invoice_id) order.

    These are the customers whose churn the per-country churn rate splits
    across countries. One map-side combined aggregation per customer.
    """
    inv = db.invoice.filter(F.col("billing_country").isNotNull())
    order = F.struct("invoice_date", "invoice_id")
    agg = inv.groupBy("customer_id").agg(
        F.count_distinct("billing_country").alias("countries"),
        F.min_by("billing_country", order).alias("first_country"),
        F.min("invoice_date").alias("first_date"),
        F.max_by("billing_country", order).alias("last_country"),
        F.max("invoice_date").alias("last_date"),
    )
    return agg.filter(F.col("countries") >= 2).select(
        "customer_id", "countries", "first_country", "first_date", "last_country", "last_date"
    )


def repurchase_intervals(db: StoreTables) -> DataFrame:
    """Per billing country, exact quantiles of the days between a customer's
    consecutive purchase days.

    An interval belongs to the country of the earlier day's last invoice.
    Intervals are counted by length first, so the ranking sees one row for
    each length, not one for each purchase.
    """
    days = db.invoice.groupBy("customer_id", F.to_date("invoice_date").alias("day")).agg(
        F.max_by("billing_country", F.struct("invoice_date", "invoice_id")).alias("billing_country"))
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gaps = days.withColumn("gap", F.datediff(following, "day")).where("gap is not null")
    counted = gaps.groupBy("billing_country", "gap").count()
    country = Window.partitionBy("billing_country")
    ranked = counted.select("billing_country", "gap", F.sum("count").over(country).alias("n"),
                            F.sum("count").over(country.orderBy("gap")).alias("up_to"))
    quantile = lambda percent: F.min(F.when(F.col("up_to") * 100 >= F.col("n") * percent, F.col("gap"))).cast("int")
    return ranked.groupBy("billing_country").agg(
        F.max("n").alias("interval_count"), *[quantile(p).alias(f"p{p}_days") for p in (25, 50, 75, 90)])
