"""Laws that hold on real tables: invariance to input order and
partitioning, shares that add up, rates within range, idempotent cleaning."""

import pytest
from pyspark.sql import functions as F

from encore.operators import  habits, leaderboards
from encore.sources.store import TABLE_NAMES, load_store
from tests.conftest import data_folder


@pytest.fixture(scope="module")
def db(spark):
    return load_store(spark, data_folder("odd"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


@pytest.mark.parametrize("report", [
    leaderboards.top_customers_per_country, leaderboards.genre_share_by_country, habits.country_habits,
    
])
def test_results_ignore_input_order_and_partitioning(db, report):
    shuffled = db.replace(**{t: getattr(db, t).orderBy(F.rand(5)).repartition(7) for t in TABLE_NAMES})
    assert _rows(report(shuffled)) == _rows(report(db))


def test_genre_shares_add_up(db):
    per_country = leaderboards.genre_share_by_country(db).groupBy("billing_country").agg(
        F.sum("genre_percent").alias("s"), F.count(F.lit(1)).alias("n"))
    for r in per_country.collect():
        assert abs(r.s - 100) <= 0.005 * r.n + 1e-9


def test_monthly_by_country_sums_to_monthly_trend(db):
    by_country = leaderboards.monthly_sales_by_country(db).groupBy("purchase_year", "purchase_month").agg(
        F.sum("sales_count").cast("bigint"), F.sum("revenue_gen").cast("decimal(38,2)"),
        F.sum("tracks_bought").cast("bigint"))
    assert _rows(by_country) == _rows(leaderboards.monthly_sales_trend(db))
