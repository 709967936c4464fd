"""The spend forecast: better than naive ones, and blind to what it predicts."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from encore.operators import forecasts
from encore.sources.store import load_store
from tests.conftest import data_folder
from tests.frames import store


@pytest.mark.parametrize("folder, beats_nothing", [("sf0.01", False), ("sf0.1", True)])
def test_forecast_beats_naive_ones(spark, folder, beats_nothing):
    db = load_store(spark, data_folder(folder))
    end = db.invoice.agg(F.max(F.to_date("invoice_date"))).first()[0]
    year = (F.to_date("invoice_date") > F.add_months(F.lit(end), -24)) & (F.to_date("invoice_date") <= F.add_months(F.lit(end), -12))
    again = db.invoice.where(year).groupBy("customer_id").agg(F.sum("total").cast("double").alias("again"))
    error = lambda c: F.sum(F.abs(c - F.col("actual_spend").cast("double")))
    found = forecasts.customer_value_forecast(db).join(again, "customer_id", "left")
    ours, repeated, nothing, least = found.agg(
        error(F.col("predicted_spend")), error(F.coalesce("again", F.lit(0.0))), error(F.lit(0.0)), F.min("predicted_spend")).first()
    assert ours < repeated and least >= 0 and (ours < nothing or not beats_nothing)


def test_later_invoices_change_only_the_actual_spend(spark):
    db, as_of = load_store(spark, data_folder("sf0.01")), dt.date(2023, 6, 30)
    past = db.replace(invoice=db.invoice.where(F.to_date("invoice_date") <= F.lit(as_of)))
    forecast = lambda d: {r.customer_id: r.predicted_spend for r in forecasts.customer_value_forecast(d, as_of).collect()}
    assert forecast(db) == forecast(past)


def test_short_histories(spark):
    invoice = lambda n, c, day, total: {"invoice_id": n, "customer_id": c, "invoice_date": dt.datetime.fromisoformat(day), "total": D(total)}
    rows = [invoice(1, 1, "2023-03-01T23:00", "5.00"), invoice(2, 1, "2024-02-28", "7.00"), invoice(3, 1, "2024-02-29", "9.00"),
            invoice(4, 2, "2024-02-29T12:00", "1.50")]
    # The latest date is 29 February 2024, so the forecast is as of 28 February 2023, before any purchase.
    assert forecasts.customer_value_forecast(store(spark, invoice=rows)).count() == 0
    got = {r.customer_id: (r.predicted_spend, r.actual_spend) for r in
           forecasts.customer_value_forecast(store(spark, invoice=rows), dt.date(2023, 3, 1)).collect()}
    # Nobody had bought a year earlier, so the last year's spend is forecast again.
    assert got == {1: (5.0, D("16.00"))}
    assert forecasts.customer_value_forecast(store(spark)).count() == 0
