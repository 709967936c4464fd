"""One function per report, taking (spark, folder of store tables).

Each binds the store tables under `folder` lazily and returns the report as
a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from encore.operators import affinity, catalog, cleaning, forecasts, habits, leaderboards, models, patterns, quality, retention, sketches
from encore.plans import jobs
from encore.session import checkpoint_root
from encore.sources.store import load_store, read_table
from encore.streaming import incremental


def sales_facts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sales_facts(load_store(spark, folder))


def genre_sales(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.genre_sales(load_store(spark, folder))


def top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.top_tracks(load_store(spark, folder))


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.top_artists(load_store(spark, folder))


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.top_genres(load_store(spark, folder))


def top_albums(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.top_albums(load_store(spark, folder))


def market_leaders_report(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.market_leaders_report(load_store(spark, folder))


def genre_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.genre_revenue_share(load_store(spark, folder))


def genre_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.genre_revenue_rank(load_store(spark, folder))


def genre_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.genre_share_by_country(load_store(spark, folder))


def top_tracks_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.top_tracks_per_country(load_store(spark, folder))


def top_genre_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.top_genre_per_country(load_store(spark, folder))


def top_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.top_customers_per_country(load_store(spark, folder))


def top_track_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.top_track_per_customer(load_store(spark, folder))


def top_track_per_customer_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.top_track_per_customer(load_store(spark, folder), ascending=True)


def track_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.track_sales(load_store(spark, folder))


def playlist_track_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.playlist_track_coverage(load_store(spark, folder))


def media_type_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.media_type_revenue(load_store(spark, folder))


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.customers_by_country(load_store(spark, folder))


def revenue_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.revenue_by_geography(load_store(spark, folder))


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.top_cities(load_store(spark, folder))


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.monthly_sales_trend(load_store(spark, folder))


def monthly_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.monthly_sales_by_country(load_store(spark, folder))


def album_promotion_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.album_promotion_candidates(load_store(spark, folder))


def invoice_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return habits.invoice_baskets(load_store(spark, folder))


def purchase_habits(spark: SparkSession, folder: str) -> DataFrame:
    return habits.purchase_habits(load_store(spark, folder))


def tenure_phase_habits(spark: SparkSession, folder: str) -> DataFrame:
    return habits.tenure_phase_habits(load_store(spark, folder))


def country_habits(spark: SparkSession, folder: str) -> DataFrame:
    return habits.country_habits(load_store(spark, folder))


def country_spend_profile(spark: SparkSession, folder: str) -> DataFrame:
    return habits.country_spend_profile(load_store(spark, folder))


def multi_genre_customers(spark: SparkSession, folder: str) -> DataFrame:
    return habits.multi_genre_customers(load_store(spark, folder))


def customer_country_moves(spark: SparkSession, folder: str) -> DataFrame:
    return habits.customer_country_moves(load_store(spark, folder))


def lapsed_customers(spark: SparkSession, folder: str) -> DataFrame:
    return habits.lapsed_customers(load_store(spark, folder))


def purchase_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return retention.purchase_timeline(load_store(spark, folder))


def customer_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return retention.customer_lifecycle(load_store(spark, folder))


def active_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return retention.active_customers_by_year(load_store(spark, folder))


def annual_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    return retention.annual_churn_rate(load_store(spark, folder))


def country_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    return retention.country_churn_rate(load_store(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_retention(load_store(spark, folder))


def churn_survival_curves(spark: SparkSession, folder: str) -> DataFrame:
    return retention.churn_survival_curves(load_store(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return retention.customer_segments(load_store(spark, folder))


def segment_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    return retention.segment_churn_risk(load_store(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return retention.customer_lifetime_value(load_store(spark, folder))


def clv_by_churn_status(spark: SparkSession, folder: str) -> DataFrame:
    return retention.clv_by_churn_status(load_store(spark, folder))


def clv_by_frequency_segment(spark: SparkSession, folder: str) -> DataFrame:
    return retention.clv_by_frequency_segment(load_store(spark, folder))


def segment_spending_decline(spark: SparkSession, folder: str) -> DataFrame:
    return retention.segment_spending_decline(load_store(spark, folder))


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.customer_value_forecast(load_store(spark, folder))


def genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.genre_affinity(load_store(spark, folder))


def album_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.album_affinity(load_store(spark, folder))


def artist_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.artist_affinity(load_store(spark, folder))


def track_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return affinity.track_pair_affinity(load_store(spark, folder))


def artist_basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.artist_basket_rules(load_store(spark, folder))


def genre_purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.genre_purchase_sequences(load_store(spark, folder))


def dedupe_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_invoice_lines(read_table(spark, folder, "invoice_line"))


def dedupe_playlists(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_playlists(read_table(spark, folder, "playlist"))


def dedupe_playlists_collated(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_playlists_collated(read_table(spark, folder, "playlist"))


def prune_playlist_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.prune_playlist_tracks(
        read_table(spark, folder, "playlist_track"), read_table(spark, folder, "playlist")
    )


def add_album_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the evolved album table and returns it as written."""
    return jobs.write_album_with_release_year(spark, folder, _output_folder(spark, "add_album_release_year"))


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_value_profile(load_store(spark, folder))


def duplicate_row_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_row_profile(load_store(spark, folder))


def referential_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.referential_integrity_check(load_store(spark, folder))


def invoice_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invoice_total_reconciliation(load_store(spark, folder))


# ---------------------------------------------------------------- maintained by streaming


def _stream_source(folder: str, table: str) -> str:
    """A file pattern matching the table's Parquet file or folder; streaming
    file sources list a pattern rather than open a single file."""
    return os.path.join(folder, f"{table}.parque[t]")


def _stream_state(spark: SparkSession, name: str, state: str | None) -> incremental.StreamPaths:
    """Where a job keeps its table and progress. A job that was stopped goes
    on where it was when called again with the same folder `state`."""
    return incremental.StreamPaths.under(state, name) if state else incremental.StreamPaths.fresh(spark, name)


def dedupe_invoice_lines_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    paths = _stream_state(spark, "dedupe_invoice_lines", state)
    lines = incremental.read_stream(spark, _stream_source(folder, "invoice_line"), "invoice_line")
    incremental.run_changes(incremental.dedupe_lines_changes(lines), paths)
    return incremental.read_deduped_lines(spark, paths)


def monthly_sales_trend_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    paths = _stream_state(spark, "monthly_sales_trend", state)
    lines = incremental.read_stream(spark, _stream_source(folder, "invoice_line"), "invoice_line")
    incremental.run_changes(incremental.monthly_changes(lines), paths)
    return incremental.publish_monthly(spark, paths, read_table(spark, folder, "invoice"))


def revenue_by_geography_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    paths = _stream_state(spark, "revenue_by_geography", state)
    invoices = incremental.read_stream(spark, _stream_source(folder, "invoice"), "invoice")
    incremental.run_changes(incremental.geography_changes(invoices), paths)
    return incremental.read_geography(spark, paths)


def track_revenue_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    paths = _stream_state(spark, "track_revenue", state)
    lines = incremental.read_stream(spark, _stream_source(folder, "invoice_line"), "invoice_line")
    incremental.run_changes(incremental.track_changes(lines), paths)
    return incremental.read_track_revenue(spark, paths)


def churn_alerts_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    paths = _stream_state(spark, "churn_alerts", state)
    invoices = incremental.read_stream(spark, _stream_source(folder, "invoice"), "invoice")
    incremental.run_changes(incremental.purchase_day_changes(invoices), paths)
    return incremental.publish_churn_alerts(spark, paths)


# ---------------------------------------------------------------- approximate summaries


def approx_monthly_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_monthly_distinct_buyers(load_store(spark, folder))


def invoice_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.invoice_total_quantiles(load_store(spark, folder))


def heavy_hitter_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_tracks(load_store(spark, folder))


def period_activity_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Writes a summary per month and answers months, quarters and years from them."""
    return sketches.period_activity(jobs.write_month_summaries(spark, folder, _output_folder(spark, "period_activity_summaries")))


# ---------------------------------------------------------------- jobs that write tables


def _output_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_root(spark), "outputs", name, uuid.uuid4().hex)


def clean_sales_tables(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.clean_sales_tables(spark, folder, _output_folder(spark, "clean_sales_tables"))


def build_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the sales table and the rejected lines; returns the sales table."""
    return jobs.build_sales_mart(spark, folder, _output_folder(spark, "build_sales_mart"))


def merge_duplicate_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the merged artist and album tables; returns what became of each artist."""
    return jobs.merge_duplicate_artists(spark, folder, _output_folder(spark, "merge_duplicate_artists"))


def store_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    analysis = {
        "dedupe_invoice_lines": dedupe_invoice_lines, "dedupe_playlists": dedupe_playlists,
        "prune_playlist_tracks": prune_playlist_tracks, "top_tracks": top_tracks, "top_artists": top_artists,
        "top_genres": top_genres, "customers_by_country": customers_by_country,
        "revenue_by_geography": revenue_by_geography, "top_cities": top_cities,
        "top_customers_per_country": top_customers_per_country, "top_track_per_customer": top_track_per_customer,
        "monthly_sales_trend": monthly_sales_trend, "annual_churn_rate": annual_churn_rate,
        "genre_revenue_share": genre_revenue_share, "genre_revenue_rank": genre_revenue_rank,
        "multi_genre_customers": multi_genre_customers, "lapsed_customers": lapsed_customers,
        "album_promotion_candidates": album_promotion_candidates, "top_genre_per_country": top_genre_per_country,
        "tenure_phase_habits": tenure_phase_habits, "genre_affinity": genre_affinity,
        "album_affinity": album_affinity, "artist_affinity": artist_affinity, "country_habits": country_habits,
        "country_churn_rate": country_churn_rate, "segment_churn_risk": segment_churn_risk,
        "clv_by_churn_status": clv_by_churn_status, "clv_by_frequency_segment": clv_by_frequency_segment,
        "add_album_release_year": add_album_release_year, "country_spend_profile": country_spend_profile,
        "media_type_revenue": media_type_revenue,
    }
    return jobs.store_analysis_run(spark, folder, _output_folder(spark, "store_analysis_run"), analysis)


def discounted_line_share(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.discounted_line_share(load_store(spark, folder))


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return habits.repurchase_intervals(load_store(spark, folder))


# ---------------------------------------------------------------- learned models


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_kmeans_segments(load_store(spark, folder))


def track_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return models.track_recommendations(load_store(spark, folder))


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return models.churn_propensity(load_store(spark, folder))
