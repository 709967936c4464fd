"""Enriched sales lines: the join every leaderboard and affinity report shares.

The catalog side (track with genre, album and artist) is joined first, as
dimensions only, and the invoice lines are joined to it once on track_id.
Which dimensions are required is part of a report's meaning: an inner join
to album drops tracks without an album, so each report states what it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import line_revenue, money_sum
from encore.sources.store import StoreTables

FULL_CATALOG = ("genre", "album", "artist")


def track_catalog(db: StoreTables, need: tuple[str, ...] = FULL_CATALOG) -> DataFrame:
    """Tracks that have every dimension in `need` present in its table.

    Join strategies are left to adaptive execution, which broadcasts a side
    only when it has measured it to be small.
    """
    t = db.track.select(
        "track_id", F.col("name").alias("track_name"), "album_id", "genre_id", "media_type_id"
    )
    if "genre" in need:
        t = t.join(db.genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id")
    if "album" in need or "artist" in need:
        albums = db.album.select("album_id", "title", "artist_id")
        if "artist" in need:
            albums = albums.join(db.artist.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
        t = t.join(albums, "album_id")
    return t


def market_invoices(db: StoreTables, market: str | None) -> DataFrame:
    """Invoices, restricted to one billing country when `market` is given.

    The comparison is exact; the filter is pushed into the Parquet scan.
    """
    inv = db.invoice
    if market is not None:
        inv = inv.filter(F.col("billing_country") == F.lit(market))
    return inv


def sales_lines(db: StoreTables, market: str | None = None, need: tuple[str, ...] = FULL_CATALOG) -> DataFrame:
    """Invoice lines joined to their invoice and to a track that has `need`.

    Lines are first reduced to the market's invoices (a shuffle on
    invoice_id), then joined to the track catalog on track_id.
    """
    inv = market_invoices(db, market).select("invoice_id", "customer_id", "invoice_date", "billing_country")
    lines = db.invoice_line.join(inv, "invoice_id")
    return lines.join(track_catalog(db, need), "track_id").withColumn("revenue", line_revenue())


def track_revenue(db: StoreTables, market: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Exact line revenue per track (and per `by` invoice columns) of the
    market's invoices.

    Aggregating before the catalog join shrinks that join from one row per
    line to one row per track, and the hot best-selling track is summed by
    map-side partial aggregation instead of being joined line by line.
    Catalog joins with unique keys only filter and label, so revenue per
    catalog entity is the sum of these per-track figures.
    """
    inv = market_invoices(db, market).select("invoice_id", *by)
    return (
        db.invoice_line.select("invoice_id", "track_id", "quantity", "unit_price")
        .join(inv, "invoice_id")
        .groupBy("track_id", *by)
        .agg(money_sum(line_revenue()).alias("revenue"))
    )


def sales_facts(db: StoreTables, market: str | None = None) -> DataFrame:
    """One enriched row per sold line with a genre, an album and an artist."""
    return sales_lines(db, market).select(
        "invoice_line_id", "invoice_id", "customer_id", "invoice_date", "billing_country",
        "track_id", "track_name", "genre_id", "genre_name", "album_id", "title",
        "artist_id", "artist_name", "quantity", "unit_price", "revenue",
    )
