"""Learned models: k-means assignments are nearest-centre, recommendations
recover held-out community structure and skip bought tracks, and the churn
model ranks held-out customers better than chance."""

import datetime as dt
import random
from decimal import Decimal as D

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from encore.operators import models
from encore.sources.store import load_store
from tests.conftest import data_folder
from tests.frames import store


def test_kmeans_assigns_each_customer_to_its_nearest_centre(spark):
    db = load_store(spark, data_folder("sf0.001"))
    model, feats = models.fit_customer_kmeans(db, k=3)
    out = model.transform(feats).select("_x", "segment").collect()
    centres = np.array(model.stages[-1].clusterCenters())
    assert len(out) == feats.count()
    for r in out:
        d = ((centres - np.array(r["_x"].toArray())) ** 2).sum(axis=1)
        assert d[r["segment"]] <= d.min() + 1e-9


def test_recommendations_follow_co_purchase_communities(spark):
    # Made-up purchase history: customers 1-30 buy only tracks 1-20,
    # customers 31-60 only tracks 21-40.
    rnd = random.Random(3)
    invoices, lines, bought = [], [], {}
    iid = lid = 0
    for c in range(1, 61):
        pool = range(1, 21) if c <= 30 else range(21, 41)
        picks = rnd.sample(list(pool), 8)
        bought[c] = set(picks)
        for t in picks:
            iid += 1
            lid += 1
            invoices.append({"invoice_id": iid, "customer_id": c, "invoice_date": dt.datetime(2021, 1, 1),
                             "total": D("1.00")})
            lines.append({"invoice_line_id": lid, "invoice_id": iid, "track_id": t, "unit_price": D("1.00"),
                          "quantity": 1})
    db = store(spark, invoice=invoices, invoice_line=lines,
               track=[{"track_id": t, "name": f"T{t}", "unit_price": D("1.00")} for t in range(1, 41)])
    recs = models.track_recommendations(db, n=5, rank=4, reg=0.01).collect()
    per = {}
    for r in recs:
        per.setdefault(r.customer_id, []).append(r)
    assert set(per) == set(range(1, 61))
    same, total = 0, 0
    for c, rs in per.items():
        assert sorted(r.rank for r in rs) == list(range(1, len(rs) + 1)) and len(rs) == 5
        assert not {r.track_id for r in rs} & bought[c]
        for r in rs:
            total += 1
            same += (r.track_id <= 20) == (c <= 30)
    assert same / total >= 0.9


def test_churn_model_beats_chance_a_year_later(spark):
    """Train the shipped model as of two years before the end of the data and
    score the year after."""
    days, end = models.purchase_days(load_store(spark, data_folder("sf0.01")))
    year_before = end.replace(year=end.year - 1)
    model, _ = models.fit_churn_model(days.filter(F.col("day") <= year_before), year_before)
    scored = model.transform(models.churn_features(days, F.lit(year_before), end))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    assert auc > 0.6


def test_churn_scores_are_probabilities_for_active_customers(spark):
    db = load_store(spark, data_folder("sf0.001"))
    rows = models.churn_propensity(db).collect()
    assert rows and all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert all(r.recency_days <= 366 for r in rows)
    assert len({r.customer_id for r in rows}) == len(rows)


def test_models_return_empty_results_without_purchases(spark):
    db = store(spark)
    for fn in (models.track_recommendations, models.churn_propensity, models.customer_kmeans_segments):
        df = fn(db)
        assert df.count() == 0 and len(df.columns) >= 4


def test_recommendations_on_real_tables_skip_bought_tracks(spark):
    db = load_store(spark, data_folder("sf0.001"))
    recs = models.track_recommendations(db, n=5)
    bought = models.purchase_strength(db).select("customer_id", "track_id")
    assert recs.join(bought, ["customer_id", "track_id"]).count() == 0
    per_customer = recs.groupBy("customer_id").agg(F.count("*").alias("n"))
    assert per_customer.filter("n > 5").count() == 0
    assert recs.select("customer_id").distinct().count() == bought.select("customer_id").distinct().count()


def test_recommendations_match_a_bestseller_list_on_held_out_invoices(spark):
    db = load_store(spark, data_folder("sf0.01"))
    last = db.invoice.groupBy("customer_id").agg(F.max("invoice_id").alias("invoice_id"))
    past = db.replace(invoice=db.invoice.join(last, "invoice_id", "left_anti"))
    bought = models.purchase_strength(past).select("customer_id", "track_id").cache()
    later = models.purchase_strength(db.replace(invoice=db.invoice.join(last.select("invoice_id"), "invoice_id")))
    new = later.select("customer_id", "track_id").join(bought, ["customer_id", "track_id"], "left_anti").cache()
    hits = models.track_recommendations(past, n=10).join(new, ["customer_id", "track_id"]).count()

    sellers = [r[0] for r in bought.groupBy("track_id").count().orderBy(F.desc("count"), "track_id").limit(400).collect()]
    owned, wanted = {}, {}
    for rows, into in ((bought, owned), (new, wanted)):
        for customer, track in rows.collect():
            into.setdefault(customer, set()).add(track)
    baseline = 0
    for customer, tracks in wanted.items():
        if customer in owned:
            baseline += len(tracks & set([t for t in sellers if t not in owned[customer]][:10]))
    assert hits >= baseline


def test_recommendations_take_ids_beyond_32_bits(spark):
    big = 2 ** 40
    db = store(spark, invoice=[{"invoice_id": i, "customer_id": big + i % 4, "invoice_date": dt.datetime(2021, 1, 1),
                                "total": D("1.00")} for i in range(12)],
               invoice_line=[{"invoice_line_id": i, "invoice_id": i, "track_id": big + i % 5, "unit_price": D("1.00"),
                              "quantity": 1} for i in range(12)],
               track=[{"track_id": big + t, "name": f"T{t}", "unit_price": D("1.00")} for t in range(5)])
    found = models.track_recommendations(db, n=2, rank=2, clusters=2).collect()
    assert found and all(r.customer_id >= big and r.track_id >= big for r in found)


def test_clusters_rank_only_as_many_tracks_as_a_customer_can_need(spark, monkeypatch):
    rnd = random.Random(5)
    bought = {c: set(rnd.choices(range(60), range(60, 0, -1), k=rnd.choice([1, 3, 6]))) for c in range(40)}
    bought[40] = set(range(58))  # leaves fewer tracks than are asked for
    pairs = [(c, t) for c, tracks in bought.items() for t in tracks]
    db = store(spark, invoice=[{"invoice_id": c, "customer_id": c, "invoice_date": dt.datetime(2021, 1, 1),
                                "total": D("1.00")} for c in bought],
               invoice_line=[{"invoice_line_id": i, "invoice_id": c, "track_id": t, "unit_price": D("1.00"), "quantity": 1}
                             for i, (c, t) in enumerate(pairs)],
               track=[{"track_id": t, "name": f"T{t}", "unit_price": D("1.00")} for t in range(60)])
    kept, keep = {}, models.stored

    def stored(df, name):
        kept[name] = keep(df, name)
        return kept[name]

    monkeypatch.setattr(models, "stored", stored)

    def expected():
        group = dict(kept["clusters"].select("customer_id", "_c").collect())
        for c, own in bought.items():
            peers = [p for p in bought if group[p] == group[c]]
            share = lambda t, among: sum(t in bought[p] for p in among) / len(among)
            sold = {t for tracks in bought.values() for t in tracks}
            best = sorted(sold - own, key=lambda t: (-(0.5 * share(t, peers) + 0.5 * share(t, bought)), t))
            yield from ((c, t, rank) for rank, t in enumerate(best[:4], 1))

    found = models.track_recommendations(db, n=4, rank=2, clusters=3)
    assert sorted(tuple(r) for r in found.select("customer_id", "track_id", "rank").collect()) == sorted(expected())
    del bought[40]
    few = db.replace(invoice=db.invoice.where("customer_id < 40"))
    found = models.track_recommendations(few, n=4, rank=2, clusters=3)
    assert sorted(tuple(r) for r in found.select("customer_id", "track_id", "rank").collect()) == sorted(expected())
    assert kept["rankings"].count() <= 3 * (4 + max(map(len, bought.values())))
