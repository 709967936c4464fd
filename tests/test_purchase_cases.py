"""Hand-worked cases of reports on repurchase and discounts."""

import datetime as dt
from decimal import Decimal as D

from encore.operators import habits, leaderboards
from tests.frames import store


def _invoice(number, customer, day, country):
    return {"invoice_id": number, "customer_id": customer, "invoice_date": day, "billing_country": country, "total": D("1.00")}


def test_repurchase_intervals(spark):
    day = dt.datetime
    db = store(spark, invoice=[
        _invoice(1, 1, day(2021, 1, 1), "A"), _invoice(2, 1, day(2021, 1, 1, 9), "B"), _invoice(3, 1, day(2021, 1, 11), None),
        _invoice(4, 1, day(2021, 1, 12), "A"), _invoice(5, 2, day(2021, 1, 1), "B"), _invoice(6, 2, day(2021, 1, 3), "B"),
        _invoice(7, 3, day(2021, 5, 5), "C")])
    rows = {r[0]: tuple(r)[1:] for r in habits.repurchase_intervals(db).collect()}
    # The first day of customer 1 ends in B: intervals 10 and 2 there, 1 without a country.
    assert rows == {"B": (2, 2, 2, 10, 10), None: (1, 1, 1, 1, 1)}


def test_discounted_line_share(spark):
    lines = [(1, 1, "0.50", 1), (2, 1, "1.00", 2), (3, 2, "0.00", 1), (4, 3, "0.10", 1)]
    db = store(spark, genre=[{"genre_id": 7, "name": "Rock"}],
               invoice=[_invoice(1, 1, dt.datetime(2021, 3, 1), "A")],
               track=[{"track_id": 1, "genre_id": 7, "unit_price": D("1.00")}, {"track_id": 2, "genre_id": 7, "unit_price": D("0.00")},
                      {"track_id": 3, "genre_id": None, "unit_price": D("1.00")}],
               invoice_line=[{"invoice_line_id": i, "invoice_id": 1, "track_id": t, "unit_price": D(p), "quantity": q}
                             for i, t, p, q in lines])
    assert [tuple(r) for r in leaderboards.discounted_line_share(db).collect()] == [
        (7, "Rock", 2021, 3, 3, 1, D("2.50"), D("0.50"), 33.33, 20.0)]
