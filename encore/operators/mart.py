"""The analysis-ready sales table: every invoice line is either usable and
enriched, or set aside with the reason.

Lines move twice at most: to their track while they have few columns, and to
their invoice, where re-sent lines are found as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import line_revenue
from encore.operators.cleaning import LINE_KEYS
from encore.sources.scratch import stored
from encore.sources.store import StoreTables

DUPLICATE, MISSING_INVOICE, MISSING_TRACK = "duplicate", "missing invoice", "missing track"
MART_COLUMNS = (
    "invoice_line_id", "invoice_id", "customer_id", "invoice_date", "billing_country", "track_id", "genre_id",
    "album_id", "artist_id", "quantity", "unit_price", "revenue",
)


def conformed_countries(invoice: DataFrame) -> DataFrame:
    """(billing_country, conformed) of every stored spelling.

    Spellings that differ only in letter case or outer spaces are one country,
    written as most of its invoices write it (without those spaces); of equally
    frequent spellings the first in code-point order. There is no row for NULL.
    """
    stored = invoice.where(F.col("billing_country").isNotNull()).groupBy("billing_country").agg(F.count(F.lit(1)).alias("_n"))
    spelled = stored.withColumn("_spelling", F.trim("billing_country"))
    key = F.lower(F.upper("_spelling")).alias("_key")
    counted = spelled.groupBy("_spelling").agg(F.sum("_n").alias("_n"))
    best = counted.groupBy(key).agg(F.min(F.struct((-F.col("_n")).alias("less"), "_spelling")).alias("_best"))
    return spelled.select("billing_country", key).join(best, "_key").select(
        "billing_country", F.col("_best._spelling").alias("conformed"))


def routed_lines(db: StoreTables) -> DataFrame:
    """Every invoice line with the columns of the sales table and `reason`:
    NULL for usable lines, else why the line is set aside."""
    countries = stored(conformed_countries(db.invoice), "countries")
    invoices = db.invoice.select("invoice_id", "customer_id", "invoice_date", "billing_country", F.lit(True).alias("_invoice"))
    invoices = invoices.join(countries, "billing_country", "left").drop("billing_country")
    albums = db.album.select("album_id", "artist_id")
    tracks = db.track.select("track_id", "genre_id", "album_id", F.lit(True).alias("_track")).join(albums, "album_id", "left")
    # Lines meet their invoice last: equal lines are then in one place already and are compared without moving again.
    joined = db.invoice_line.join(tracks, "track_id", "left").join(invoices, "invoice_id", "left")
    first = F.min("invoice_line_id").over(Window.partitionBy(*LINE_KEYS))
    reason = (
        F.when(~F.coalesce(F.col("invoice_line_id") == F.col("_first"), F.lit(False)), DUPLICATE)
        .when(F.col("_invoice").isNull(), MISSING_INVOICE)
        .when(F.col("_track").isNull(), MISSING_TRACK)
    )
    return joined.withColumn("_first", first).withColumns({"revenue": line_revenue(), "billing_country": F.col("conformed"), "reason": reason}).select(
        *MART_COLUMNS, "reason")
