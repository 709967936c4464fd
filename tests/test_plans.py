"""Physical-plan properties that matter at scale."""

import re

import pytest

from encore.plans import reports
from encore.session import TASK_SIZES
from tests.conftest import data_folder


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["annual_churn_rate", "country_churn_rate", "customer_segments",
                                  "lapsed_customers", "active_customers_by_year", "genre_affinity",
                                  "top_customers_per_country", "purchase_timeline"])
def test_no_cartesian_or_nested_loop(spark, name):
    text = plan_text(getattr(reports, name)(spark, data_folder("sf0.001")))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", ["top_tracks", "genre_revenue_share", "album_promotion_candidates"])
def test_market_filter_reaches_the_scan(spark, name):
    text = plan_text(getattr(reports, name)(spark, data_folder("sf0.001")))
    assert "EqualTo(billing_country,USA)" in text


def test_no_python_in_the_hot_path(spark):
    for name in ["sales_facts", "monthly_sales_trend", "customer_lifetime_value", "track_pair_affinity"]:
        text = plan_text(getattr(reports, name)(spark, data_folder("sf0.001")))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


@pytest.mark.parametrize("name", ["top_customers_per_country", "top_tracks_per_country", "top_genre_per_country",
                                  "top_track_per_customer", "top_track_per_customer_as_written"])
def test_per_group_top_is_limited_before_the_shuffle(spark, name):
    text = plan_text(getattr(reports, name)(spark, data_folder("sf0.001")))
    assert text.count("WindowGroupLimit") >= 2


def test_dedupe_has_no_window(spark):
    for name in ["dedupe_invoice_lines", "dedupe_playlists", "prune_playlist_tracks"]:
        assert "Window" not in plan_text(getattr(reports, name)(spark, data_folder("sf0.001")))


@pytest.mark.parametrize("name,table,columns", [
    ("customers_by_country", "patron", "struct<country:string>"),
    ("revenue_by_geography", "invoice",
     "struct<billing_city:string,billing_state:string,billing_country:string,total:decimal(12,2)>"),
    ("monthly_sales_trend", "invoice", "struct<invoice_id:bigint,invoice_date:timestamp_ntz>"),
])
def test_scans_read_only_needed_columns(spark, name, table, columns):
    text = plan_text(getattr(reports, name)(spark, data_folder("sf0.001")))
    scans = [line for line in text.split("\n") if f"/{table}.parquet" in line]
    assert scans and all(f"ReadSchema: {columns}" in line for line in scans)


def test_task_sizes_are_bounded_unless_the_session_has_its_own(spark):
    other = spark.newSession()
    own, free, *_ = TASK_SIZES
    other.conf.set(own, "5m")
    reports.genre_sales(other, data_folder("sf0.001"))
    assert other.conf.get(own) == "5m" and other.conf.get(free) == TASK_SIZES[free]


def test_basket_items_are_deduplicated_where_they_lie(spark):
    other = spark.newSession()
    other.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for name in ["genre_affinity", "album_affinity", "artist_affinity", "track_pair_affinity"]:
        text = plan_text(getattr(reports, name)(other, data_folder("sf0.001")))
        assert "hashpartitioning(_basket" in text and not re.search(r"hashpartitioning\(_basket#\d+L?, _item#", text)
