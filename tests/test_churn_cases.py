"""Churn, tenure and segment figures on a four-customer history worked out
by hand. Every invoice has one line and a total of 10.00; the data ends on
2020-12-30."""

import datetime as dt
from decimal import Decimal

import pytest

from encore.operators import habits
from tests.frames import store

HISTORY = {
    1: ("USA", ["2017-03-01", "2018-03-01", "2019-03-01", "2020-03-01"]),
    2: ("USA", ["2017-06-10", "2018-06-11", "2019-05-01", "2020-04-01"]),
    3: ("Canada", ["2017-02-01", "2018-01-15", "2019-01-10"]),
    4: ("Canada", ["2020-12-30"]),
}


@pytest.fixture(scope="module")
def db(spark):
    invoices, lines, patrons = [], [], []
    iid = 100
    for cid, (country, dates) in HISTORY.items():
        patrons.append({"customer_id": cid, "first_name": f"F{cid}", "last_name": f"L{cid}", "country": country})
        for d in dates:
            iid += 1
            invoices.append({"invoice_id": iid, "customer_id": cid, "billing_country": country,
                             "invoice_date": dt.datetime.fromisoformat(d), "total": Decimal("10.00")})
            lines.append({"invoice_line_id": iid * 10, "invoice_id": iid, "track_id": 1,
                          "unit_price": Decimal("10.00"), "quantity": 1})
    return store(spark, invoice=invoices, invoice_line=lines, patron=patrons,
                 track=[{"track_id": 1, "name": "t", "unit_price": Decimal("10.00")}])


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_lapsed_after_three_months(db):
    assert rows(habits.lapsed_customers(db), "customer_id") == [(1,), (2,), (3,)]


def test_tenure_phases(db):
    got = {(r.customer_id, r.classify): r.frequency for r in habits.tenure_phase_habits(db).collect()}
    assert got[(1, "new")] == 1.0 and got[(1, "old")] == 0.12
