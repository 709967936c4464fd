"""Sales leaderboards: best tracks, artists and genres, genre shares and ranks,
geography totals and per-group winners.

Every report aggregates first and ranks the (much smaller) aggregate, so a
window never sees raw lines. Per-group "top with ties" uses rank() with a
filter, which Spark turns into a partial WindowGroupLimit below the shuffle:
each map task forwards only its local leaders, which keeps a dominant
country or customer from flooding one reducer. Global top-n uses
orderBy().limit(n), planned as TakeOrderedAndProject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import full_name, half_up_ratio, line_revenue, money_sum, to_double
from encore.operators.catalog import FULL_CATALOG, track_catalog, track_revenue
from encore.sources.store import StoreTables


def _top(df: DataFrame, value: str, key: str, n: int) -> DataFrame:
    return df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)


def _revenue_by(db: StoreTables, market: str | None, key: str, name: str, need=FULL_CATALOG,
                by: tuple[str, ...] = ()) -> DataFrame:
    """Revenue per catalog `key` (with its `name`), from per-track totals."""
    return (
        track_revenue(db, market, by)
        .join(track_catalog(db, need), "track_id")
        .groupBy(*by, key, name)
        .agg(money_sum("revenue").alias("revenue"))
    )


# ---------------------------------------------------------------- market leaders


def top_tracks(db: StoreTables, market: str = "USA", n: int = 1) -> DataFrame:
    """The n tracks with the highest line revenue in one billing market;
    ties go to the lower track_id."""
    agg = _revenue_by(db, market, "track_id", "track_name")
    return _top(agg, "revenue", "track_id", n).select(
        "track_name", F.col("revenue").alias("track_revenue")
    )


def top_artists(db: StoreTables, market: str = "USA", n: int = 1) -> DataFrame:
    """The n artists (album's artist_id) with the highest line revenue in one market."""
    agg = _revenue_by(db, market, "artist_id", "artist_name")
    return _top(agg, "revenue", "artist_id", n).select(
        "artist_name", F.col("revenue").alias("artist_revenue")
    )


def top_genres(db: StoreTables, market: str = "USA", n: int = 1) -> DataFrame:
    """The n genres with the highest line revenue over the whole market."""
    agg = _revenue_by(db, market, "genre_id", "genre_name")
    return _top(agg, "revenue", "genre_id", n).select(
        "genre_name", F.col("revenue").alias("genre_revenue")
    )


def top_albums(db: StoreTables, market: str = "USA", n: int = 1) -> DataFrame:
    """The n albums with the highest line revenue in one market; ties go to
    the lower album_id. Same line set as the other leaderboards."""
    agg = _revenue_by(db, market, "album_id", "title")
    return _top(agg, "revenue", "album_id", n).select(
        "album_id", "title", F.col("revenue").alias("album_revenue")
    )


def market_leaders_report(db: StoreTables, market: str = "USA") -> DataFrame:
    """Best track, artist and genre of one market as a three-row report.

    The market's lines are enriched once; the three aggregates read that
    same plan and Spark reuses the shared exchange.
    """
    per_track = track_revenue(db, market).join(track_catalog(db), "track_id")
    parts = []
    for level, key, name in (("track", "track_id", "track_name"), ("artist", "artist_id", "artist_name"),
                             ("genre", "genre_id", "genre_name")):
        agg = per_track.groupBy(key, name).agg(money_sum("revenue").alias("revenue"))
        parts.append(
            _top(agg, "revenue", key, 1).select(
                F.lit(level).alias("level"), F.col(key).alias("id"), F.col(name).alias("name"), "revenue"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- genre shares


def genre_sales(db: StoreTables, market: str = "USA") -> DataFrame:
    """Line revenue per sold genre in one market, with the market total.

    The total is a window over the aggregate, at most one row per genre.
    """
    agg = _revenue_by(db, market, "genre_id", "genre_name")
    return agg.select(
        "genre_id", "genre_name",
        F.col("revenue").alias("genre_revenue"),
        F.sum("revenue").over(Window.partitionBy()).cast("decimal(38,2)").alias("total_revenue"),
    )


def genre_revenue_share(db: StoreTables, market: str = "USA") -> DataFrame:
    """Each sold genre's percentage of the market's line revenue (2 dp, half-up)."""
    gs = genre_sales(db, market)
    return gs.select(
        "genre_name",
        to_double(half_up_ratio(F.col("genre_revenue") * 100, F.col("total_revenue"), 2))
        .alias("genre_percent"),
    ).orderBy(F.col("genre_percent").desc())


def genre_revenue_rank(db: StoreTables, market: str = "USA") -> DataFrame:
    """Genres ranked by market line revenue; ties share a rank, the next skips."""
    agg = _revenue_by(db, market, "genre_id", "genre_name")
    return agg.select(
        "genre_name",
        F.col("revenue").alias("genre_revenue"),
        F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("bigint").alias("ranking"),
    )


def genre_share_by_country(db: StoreTables) -> DataFrame:
    """Genre shares of line revenue for every non-NULL billing country at once."""
    agg = _revenue_by(db, None, "genre_id", "genre_name", by=("billing_country",)) \
        .filter(F.col("billing_country").isNotNull()).withColumnRenamed("revenue", "genre_revenue")
    total = F.sum("genre_revenue").over(Window.partitionBy("billing_country"))
    return agg.select(
        "billing_country", "genre_id", "genre_name", "genre_revenue",
        to_double(half_up_ratio(F.col("genre_revenue") * 100, total.cast("decimal(38,2)"), 2))
        .alias("genre_percent"),
    )


# ---------------------------------------------------------------- per-group winners


def top_tracks_per_country(db: StoreTables) -> DataFrame:
    """Per non-NULL billing country, every track tied for the highest revenue."""
    agg = _revenue_by(db, None, "track_id", "track_name", by=("billing_country",)) \
        .filter(F.col("billing_country").isNotNull()).withColumnRenamed("revenue", "track_revenue")
    w = Window.partitionBy("billing_country").orderBy(F.col("track_revenue").desc())
    return agg.withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1).drop("_r")


def top_genre_per_country(db: StoreTables, exclude: str = "USA") -> DataFrame:
    """Per billing country other than `exclude` (and not NULL), the genres tied
    for the highest line revenue; only the genre dimension is required."""
    kept = db.replace(invoice=db.invoice.filter(F.col("billing_country") != F.lit(exclude)))
    agg = _revenue_by(kept, None, "genre_id", "genre_name", need=("genre",), by=("billing_country",))
    w = Window.partitionBy("billing_country").orderBy(F.col("revenue").desc())
    return (
        agg.withColumn("ranking", F.rank().over(w).cast("bigint"))
        .filter(F.col("ranking") == 1)
        .select(F.col("billing_country").alias("country"), "genre_id", "genre_name", "revenue", "ranking")
    )


def top_customers_per_country(db: StoreTables, n: int = 5) -> DataFrame:
    """Per billing country, customers ranked by header revenue (ties share a
    rank); rows with rank <= n. Invoices without a patron row are left out.

    Invoices are summed per (country, customer) first; only that aggregate
    meets the patron table, which also supplies the names.
    """
    agg = db.invoice.groupBy("billing_country", "customer_id").agg(money_sum("total").alias("revenue"))
    named = agg.join(db.patron.select("customer_id", full_name().alias("full_name")), "customer_id")
    w = Window.partitionBy("billing_country").orderBy(F.col("revenue").desc())
    return (
        named.withColumn("ranking", F.rank().over(w).cast("bigint"))
        .filter(F.col("ranking") <= n)
        .select("billing_country", "customer_id", "full_name", "revenue", "ranking")
    )


def _customer_track_revenue(db: StoreTables) -> DataFrame:
    per_track = track_revenue(db, None, by=("customer_id",))
    return (
        per_track.join(db.track.select("track_id"), "track_id", "left_semi")
        .join(db.patron.select("customer_id"), "customer_id", "left_semi")
    )


def top_track_per_customer(db: StoreTables, ascending: bool = False) -> DataFrame:
    """Each customer's tracks tied for the highest line revenue.

    With ascending=True it keeps the lowest instead, which is what a
    rank() ordered ascending yields.
    """
    agg = _customer_track_revenue(db)
    order = F.col("revenue").asc() if ascending else F.col("revenue").desc()
    best = agg.withColumn("rnk", F.rank().over(Window.partitionBy("customer_id").orderBy(order)).cast("bigint")) \
        .filter(F.col("rnk") == 1)
    names = db.patron.select("customer_id", full_name().alias("full_name"))
    tracks = db.track.select("track_id", F.col("name").alias("track_name"))
    return best.join(names, "customer_id").join(tracks, "track_id").select(
        "full_name", "track_name", "revenue", "rnk"
    )


# ---------------------------------------------------------------- catalog-only and header reports


def _all_lines_by_track(db: StoreTables) -> DataFrame:
    """Line revenue per track over every line, whether or not its invoice exists."""
    return db.invoice_line.groupBy("track_id").agg(money_sum(line_revenue()).alias("revenue"))


def track_sales(db: StoreTables) -> DataFrame:
    """Lines, units and line revenue per track_id over all lines as given,
    whether or not the track or the invoice exists."""
    return db.invoice_line.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum(line_revenue()).alias("revenue"),
    )


def media_type_revenue(db: StoreTables) -> DataFrame:
    """Line revenue per media type over all lines (no invoice needed)."""
    mt = db.media_type.select("media_type_id", F.col("name").alias("media_name"))
    per_track = _all_lines_by_track(db).join(db.track.select("track_id", "media_type_id"), "track_id")
    return (
        per_track.join(mt, "media_type_id")
        .groupBy("media_type_id", "media_name")
        .agg(money_sum("revenue").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("media_type_id").asc())
    )


def customers_by_country(db: StoreTables) -> DataFrame:
    """Patrons per home country, buyers or not, largest first."""
    return (
        db.patron.groupBy("country")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.col("customer_count").desc(), F.col("country").asc_nulls_first())
    )


def revenue_by_geography(db: StoreTables) -> DataFrame:
    """Header revenue and invoice count per billing country, state and city."""
    return (
        db.invoice.groupBy("billing_country", "billing_state", "billing_city")
        .agg(money_sum("total").alias("total_revenue"), F.count(F.lit(1)).alias("number_of_invoices"))
        .orderBy("billing_country", "total_revenue", "number_of_invoices")
    )


def top_cities(db: StoreTables, n: int = 10) -> DataFrame:
    """The n (billing_country, billing_city) groups with the highest header revenue."""
    agg = db.invoice.groupBy("billing_country", "billing_city").agg(
        money_sum("total").alias("total_revenue"), F.count(F.lit(1)).alias("number_of_invoices")
    )
    return agg.orderBy(
        F.col("total_revenue").desc(), F.col("number_of_invoices").asc(),
        F.col("billing_country").asc_nulls_first(), F.col("billing_city").asc_nulls_first(),
    ).limit(n)


# ---------------------------------------------------------------- monthly trends


def _invoice_line_totals(db: StoreTables) -> DataFrame:
    """Lines and line revenue per invoice: the lines are reduced to one row per
    invoice before meeting the invoice header, so the join moves far fewer rows."""
    return db.invoice_line.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"), money_sum(line_revenue()).alias("line_revenue")
    )


def monthly_sales_by_country(db: StoreTables) -> DataFrame:
    """Per billing country and calendar month: invoices with lines, line revenue, lines."""
    per_invoice = _invoice_line_totals(db).join(
        db.invoice.select("invoice_id", "invoice_date", "billing_country"), "invoice_id"
    )
    return per_invoice.groupBy(
        "billing_country",
        F.year("invoice_date").alias("purchase_year"),
        F.month("invoice_date").alias("purchase_month"),
    ).agg(
        F.count(F.lit(1)).alias("sales_count"),
        money_sum("line_revenue").alias("revenue_gen"),
        F.sum("lines").cast("bigint").alias("tracks_bought"),
    )


def monthly_sales_trend(db: StoreTables) -> DataFrame:
    """Per calendar month: invoices with lines, line revenue and number of lines."""
    per_invoice = _invoice_line_totals(db).join(db.invoice.select("invoice_id", "invoice_date"), "invoice_id")
    return per_invoice.groupBy(
        F.year("invoice_date").alias("purchase_year"),
        F.month("invoice_date").alias("purchase_month"),
    ).agg(
        F.count(F.lit(1)).alias("sales_count"),
        money_sum("line_revenue").alias("revenue_gen"),
        F.sum("lines").cast("bigint").alias("tracks_bought"),
    )


# ---------------------------------------------------------------- promotion


def album_promotion_candidates(db: StoreTables, market: str = "USA", n: int = 3) -> DataFrame:
    """Albums of the market's top genre with no sale in the market, ranked by
    worldwide line revenue over all their tracks.

    The top genre is a one-row relation used in a semi join, so an empty
    market yields no rows. Market albums are removed with an anti join, in
    which a NULL album_id excludes nothing.
    """
    market_sales = track_revenue(db, market).join(track_catalog(db, ("genre",)), "track_id")
    top_genre = (
        market_sales.groupBy("genre_id").agg(money_sum("revenue").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("genre_id").asc()).limit(1)
        .select("genre_id")
    )
    genre_albums = (
        db.track.select("album_id", "genre_id")
        .join(db.genre.select("genre_id"), "genre_id", "left_semi")
        .join(top_genre, "genre_id", "left_semi")
        .select("album_id")
    )
    sold_in_market = market_sales.select("album_id").filter(F.col("album_id").isNotNull())
    candidates = (
        db.album.select("album_id", "title")
        .join(genre_albums, "album_id", "left_semi")
        .join(sold_in_market, "album_id", "left_anti")
    )
    revenue = (
        _all_lines_by_track(db)
        .join(db.track.select("track_id", "album_id"), "track_id")
        .groupBy("album_id")
        .agg(money_sum("revenue").alias("revenue"))
    )
    return _top(candidates.join(revenue, "album_id"), "revenue", "album_id", n).select(
        "album_id", "title", "revenue"
    )


def playlist_track_coverage(db: StoreTables) -> DataFrame:
    """Per playlist with memberships: distinct member tracks, how many of
    them ever sold (appear on any invoice line) and that share in percent
    (2 dp, half-up), to find playlists worth promoting or pruning.

    Memberships of playlists without a playlist row keep a NULL name.
    Sold tracks are reduced to distinct ids before the membership join.
    """
    members = db.playlist_track.select("playlist_id", "track_id").distinct()
    sold = db.invoice_line.select("track_id").distinct().withColumn("_sold", F.lit(1))
    per_playlist = members.join(sold, "track_id", "left").groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("tracks"), F.count("_sold").alias("sold_tracks")
    )
    return per_playlist.join(db.playlist.select("playlist_id", "name"), "playlist_id", "left").select(
        "playlist_id", "name", "tracks", "sold_tracks",
        to_double(half_up_ratio(F.col("sold_tracks") * 100, F.col("tracks"), 2, scale=0)).alias("sold_percent"),
    )


def discounted_line_share(db: StoreTables) -> DataFrame:
    """Per genre and calendar month, the share of lines and of line revenue
    sold below the track's list price.

    Lines are summed by track, price and month first, so the join with the
    catalog doesn't see each line of a best seller.
    """
    inv = db.invoice.select("invoice_id", F.year("invoice_date").alias("purchase_year"),
                            F.month("invoice_date").alias("purchase_month"))
    sold = db.invoice_line.join(inv, "invoice_id").groupBy(
        "track_id", "unit_price", "purchase_year", "purchase_month"
    ).agg(F.count(F.lit(1)).alias("lines"), money_sum(line_revenue()).alias("amount"))
    listed = db.track.select("track_id", "genre_id", F.col("unit_price").alias("list_price")).join(
        db.genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id")
    cheaper = F.col("unit_price") < F.col("list_price")
    totals = sold.join(listed, "track_id").groupBy("genre_id", "genre_name", "purchase_year", "purchase_month").agg(
        F.sum("lines").alias("line_count"),
        F.sum(F.when(cheaper, F.col("lines")).otherwise(0)).alias("discounted_lines"),
        money_sum("amount").alias("revenue"),
        money_sum(F.when(cheaper, F.col("amount")).otherwise(F.lit(0).cast("decimal(38,2)"))).alias("discounted_revenue"),
    )
    percent = lambda part, whole: to_double(half_up_ratio(F.col(part) * 100, F.col(whole), 2))
    return totals.select("*", percent("discounted_lines", "line_count").alias("line_percent"),
                         percent("discounted_revenue", "revenue").alias("revenue_percent"))
