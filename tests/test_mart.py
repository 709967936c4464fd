"""The sales mart and the merge of repeated artists, on hand-made rows and whole tables."""

import datetime as dt
import re
from decimal import Decimal as D

from encore.operators import mart
from encore.sources.store import load_store
from tests.conftest import data_folder
from tests.frames import store, table


def test_lines_are_routed_by_hand(spark):
    day = dt.datetime(2024, 5, 1)
    countries = {1: "France", 2: " FRANCE", 3: "france ", 4: "France", 5: None, 6: "USA", 7: "usa"}
    lines = [(1, 1, 10), (2, 1, 10), (3, 2, 10), (4, 99, 10), (5, 5, 99), (6, 6, 11), (7, 7, 12), (8, 99, 10)]
    db = store(
        spark, invoice=[{"invoice_id": i, "customer_id": i, "invoice_date": day, "billing_country": c} for i, c in countries.items()],
        invoice_line=[{"invoice_line_id": n, "invoice_id": i, "track_id": t, "unit_price": D("0.99"), "quantity": 2} for n, i, t in lines],
        track=[{"track_id": 10, "album_id": 5, "genre_id": 3}, {"track_id": 11, "album_id": 6}, {"track_id": 12}],
        album=[{"album_id": 5, "title": "a", "artist_id": 8}])
    got = {r.invoice_line_id: r for r in mart.routed_lines(db).collect()}
    assert {k: r.reason for k, r in got.items()} == {
        1: None, 2: "duplicate", 3: None, 4: "missing invoice", 5: "missing track", 6: None, 7: None, 8: "duplicate"}
    # Equally frequent spellings go by code points: 'USA' comes before 'usa'.
    assert [got[k].billing_country for k in (1, 3, 6, 7)] == ["France", "France", "USA", "USA"]
    assert (got[1].genre_id, got[1].album_id, got[1].artist_id, got[1].revenue) == (3, 5, 8, D("1.98"))
    assert (got[6].album_id, got[6].artist_id, got[7].album_id) == (6, None, None)


def test_lines_move_only_to_their_track_and_invoice(spark):
    other = spark.newSession()
    other.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = mart.routed_lines(load_store(other, data_folder("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("/invoice_line.parquet") == 1
    assert not re.search(r"hashpartitioning\((invoice_line_id|invoice_id#\d+L?, track_id)", plan)
