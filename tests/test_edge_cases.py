"""Boundary cases: ties, NULL names, month ends, half-up rounding, empty input."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from encore.functions import complete_months, half_up_ratio
from encore.operators import  habits, leaderboards
from tests.frames import store, table


def test_ties_go_to_lower_ids_and_share_ranks(spark):
    inv = [{"invoice_id": 1, "customer_id": c, "billing_country": "USA", "invoice_date": dt.datetime(2020, 1, 1),
            "total": D(v)} for c, v in zip(range(1, 8), ["90", "80", "70", "60", "50", "50", "40"])]
    patrons = [{"customer_id": c, "first_name": "A", "last_name": None if c == 2 else "B"} for c in range(1, 8)]
    for i, r in enumerate(inv):
        r["invoice_id"] = i + 1
    db = store(spark, invoice=inv, patron=patrons)
    got = sorted((r.ranking, r.customer_id, r.full_name) for r in leaderboards.top_customers_per_country(db).collect())
    assert [g[0] for g in got] == [1, 2, 3, 4, 5, 5]
    assert got[1][2] is None


def _sales_db(spark, line_specs):
    """line_specs: (invoice_id, track_id, genre_id, amount)."""
    tracks = {(t, g) for _, t, g, _ in line_specs}
    return store(
        spark,
        invoice=[{"invoice_id": i, "customer_id": 1, "billing_country": "USA",
                  "invoice_date": dt.datetime(2020, 1, 1), "total": D("0")} for i in {s[0] for s in line_specs}],
        invoice_line=[{"invoice_line_id": n, "invoice_id": i, "track_id": t, "unit_price": D(a), "quantity": 1}
                      for n, (i, t, _, a) in enumerate(line_specs)],
        track=[{"track_id": t, "name": f"T{t}", "album_id": 1, "genre_id": g, "unit_price": D("1")} for t, g in tracks],
        genre=[{"genre_id": g, "name": f"G{g}"} for g in (1, 2, 3)],
        album=[{"album_id": 1, "title": "A", "artist_id": 1}],
        artist=[{"artist_id": 1, "name": "R"}],
        patron=[{"customer_id": 1, "first_name": "A", "last_name": "B"}],
    )


def test_top_track_tie_and_genre_shares(spark):
    db = _sales_db(spark, [(1, 4, 1, "2.00"), (2, 2, 2, "1.00"), (2, 2, 2, "1.00")])
    assert [r.track_name for r in leaderboards.top_tracks(db).collect()] == ["T2"]
    shares = sorted((r.genre_name, r.genre_percent) for r in leaderboards.genre_revenue_share(db).collect())
    assert shares == [("G1", 50.0), ("G2", 50.0)]
    db = _sales_db(spark, [(1, 4, 1, "2.00"), (2, 2, 2, "1.00")])
    shares = sorted((r.genre_name, r.genre_percent) for r in leaderboards.genre_revenue_share(db).collect())
    assert shares == [("G1", 66.67), ("G2", 33.33)]


def test_top_track_per_customer_direction(spark):
    db = _sales_db(spark, [(1, 4, 1, "5.00"), (1, 2, 2, "1.00")])
    assert [r.track_name for r in leaderboards.top_track_per_customer(db).collect()] == ["T4"]
    assert [r.track_name for r in leaderboards.top_track_per_customer(db, ascending=True).collect()] == ["T2"]


def test_lapse_compares_full_timestamps(spark):
    def db(end):
        inv = [{"invoice_id": 1, "customer_id": 1, "invoice_date": dt.datetime(2020, 9, 30, 12), "total": D("1")},
               {"invoice_id": 2, "customer_id": 2, "invoice_date": end, "total": D("1")}]
        return store(spark, invoice=inv, patron=[{"customer_id": 1}, {"customer_id": 2}])
    assert habits.lapsed_customers(db(dt.datetime(2020, 12, 30, 12))).count() == 0
    assert [r.customer_id for r in habits.lapsed_customers(db(dt.datetime(2020, 12, 30, 12, 1))).collect()] == [1]


def test_month_end_tenure_and_half_up_mean(spark):
    inv = [{"invoice_id": 1, "customer_id": 1, "invoice_date": dt.datetime(2020, 1, 31), "total": D("1.00")},
           {"invoice_id": 2, "customer_id": 1, "invoice_date": dt.datetime(2020, 2, 29), "total": D("1.01")}]
    lines = [{"invoice_line_id": i, "invoice_id": i, "track_id": 1, "unit_price": D("1"), "quantity": 1} for i in (1, 2)]
    r = habits.purchase_habits(store(spark, invoice=inv, invoice_line=lines)).collect()[0]
    assert (r.tenure, r.frequency, r.avg_amount) == (1, 2.0, 1.01)


def test_complete_months_and_rounding_primitives(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 31), dt.datetime(2020, 2, 29)), (dt.datetime(2020, 1, 15, 10), dt.datetime(2020, 2, 15, 9)),
         (dt.datetime(2020, 1, 15, 10), dt.datetime(2020, 2, 15, 10)), (dt.datetime(2019, 12, 31), dt.datetime(2021, 1, 1))],
        "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(complete_months("a", "b")).collect()] == [0, 0, 1, 12]
    nums = spark.createDataFrame([(D("1.005"), 1), (D("-1.005"), 1), (D("2"), 3), (D("1"), 0)], "n decimal(10,3), d int")
    got = [r[0] for r in nums.select(half_up_ratio(F.col("n"), F.col("d"), 2, scale=3)).collect()]
    assert got == [D("1.01"), D("-1.01"), D("0.67"), None]


def test_equal_city_revenue_orders_fewer_invoices_first(spark):
    inv = [{"invoice_id": i, "customer_id": 1, "billing_country": "X", "billing_city": c,
            "invoice_date": dt.datetime(2020, 1, 1), "total": D(t)}
           for i, (c, t) in enumerate([("B", "3.00"), ("B", "3.00"), ("A", "2.00"), ("A", "2.00"), ("A", "2.00")])]
    got = [r.billing_city for r in leaderboards.top_cities(store(spark, invoice=inv)).collect()]
    assert got == ["B", "A"]


def _catalog_db(spark, lines, tracks, invoices):
    return store(
        spark,
        invoice=invoices,
        invoice_line=[{"invoice_line_id": n, "invoice_id": i, "track_id": t, "unit_price": D(a), "quantity": 1}
                      for n, (i, t, a) in enumerate(lines)],
        track=tracks,
        genre=[{"genre_id": 1, "name": "G1"}, {"genre_id": 2, "name": "G2"}],
        album=[{"album_id": a, "title": f"A{a}", "artist_id": 1} for a in (10, 20, 30)],
        artist=[{"artist_id": 1, "name": "R"}],
    )


def test_album_less_track_is_dropped_by_full_catalog_reports_only(spark):
    tracks = [{"track_id": 1, "name": "T1", "album_id": None, "genre_id": 1, "unit_price": D("1")},
              {"track_id": 2, "name": "T2", "album_id": 10, "genre_id": 2, "unit_price": D("1")}]
    inv = [{"invoice_id": 1, "customer_id": 1, "billing_country": "X", "invoice_date": dt.datetime(2020, 1, 1),
            "total": D("0")},
           {"invoice_id": 2, "customer_id": 1, "billing_country": None, "invoice_date": dt.datetime(2020, 1, 1),
            "total": D("0")}]
    db = _catalog_db(spark, [(1, 1, "5.00"), (1, 2, "1.00"), (2, 2, "9.00")], tracks, inv)
    assert [tuple(r) for r in leaderboards.top_tracks(db, market="X").collect()] == [("T2", D("1.00"))]
    per_country = [(r.country, r.genre_id) for r in leaderboards.top_genre_per_country(db).collect()]
    assert per_country == [("X", 1)]


def test_null_album_market_sale_excludes_nothing(spark):
    tracks = [{"track_id": 1, "name": "T1", "album_id": None, "genre_id": 1, "unit_price": D("1")},
              {"track_id": 2, "name": "T2", "album_id": 10, "genre_id": 1, "unit_price": D("1")},
              {"track_id": 3, "name": "T3", "album_id": 20, "genre_id": 1, "unit_price": D("1")},
              {"track_id": 4, "name": "T4", "album_id": 20, "genre_id": 2, "unit_price": D("1")},
              {"track_id": 5, "name": "T5", "album_id": 30, "genre_id": 2, "unit_price": D("1")}]
    inv = [{"invoice_id": 1, "customer_id": 1, "billing_country": "USA", "invoice_date": dt.datetime(2020, 1, 1),
            "total": D("0")},
           {"invoice_id": 2, "customer_id": 1, "billing_country": "FR", "invoice_date": dt.datetime(2020, 1, 1),
            "total": D("0")}]
    lines = [(1, 1, "4.00"), (1, 2, "1.00"), (2, 3, "2.00"), (2, 4, "7.00"), (2, 5, "8.00")]
    got = [tuple(r) for r in leaderboards.album_promotion_candidates(_catalog_db(spark, lines, tracks, inv)).collect()]
    # Genre 1 leads the USA; album 10 sold there; album 20 has a genre-1 track and
    # earns 9.00 over all its tracks; album 30 has no genre-1 track.
    assert got == [(20, "A20", D("9.00"))]
