"""Approximate summaries stay within their stated bounds of the exact values."""

import pytest
from pyspark.sql import functions as F

from encore.operators import sketches
from encore.sources.store import load_store
from tests.conftest import data_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def db(spark, request):
    return load_store(spark, data_folder(request.param))


def test_distinct_buyers_within_five_percent(db):
    exact = {(r[0], r[1]): r[2] for r in db.invoice.groupBy(F.year("invoice_date"), F.month("invoice_date"))
             .agg(F.count_distinct("customer_id")).collect()}
    approx = {(r.purchase_year, r.purchase_month): r.approx_buyers
              for r in sketches.approx_monthly_distinct_buyers(db).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_quantiles_rank_error(db):
    totals = sorted(r[0] for r in db.invoice.select("total").collect())
    n = len(totals)
    got = {r.p: r.total_quantile for r in sketches.invoice_total_quantiles(db).collect()}
    assert sorted(got) == [0.25, 0.5, 0.75, 0.9, 0.99]
    for p, v in got.items():
        ranks = [i + 1 for i, t in enumerate(totals) if t == v]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n


def test_heavy_hitters_bounds(db):
    n = db.invoice_line.count()
    exact = {r[0]: r[1] for r in db.invoice_line.groupBy("track_id").count().collect()}
    got = {r.track_id: r.approx_lines for r in sketches.heavy_hitter_tracks(db).collect()}
    for t, c in exact.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.009 * n:
            assert t not in got
    for t, c in got.items():
        assert abs(c - exact[t]) <= 0.001 * n
