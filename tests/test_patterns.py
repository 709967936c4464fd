"""Basket rules and genre orders against every set and order tried in turn."""

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from encore.operators import patterns
from tests.frames import store

GENRES, ARTISTS = 5, 7


@pytest.fixture(scope="module")
def sales():
    """Random lines of (invoice, customer, day, track); some tracks and invoices are unknown."""
    rng = random.Random(3)
    lines = []
    for invoice in range(120):
        day = dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randrange(9), hours=rng.randrange(24))
        for _ in range(rng.randint(0, 5)):
            lines.append((invoice, invoice % 23, day, rng.randrange(ARTISTS * GENRES + 2)))
    return lines


@pytest.fixture(scope="module")
def db(spark, sales):
    # Track t is by artist t % ARTISTS and of genre t // ARTISTS; two tracks lack a genre or a row.
    tracks = [{"track_id": t, "name": "t", "album_id": t % ARTISTS, "genre_id": t // ARTISTS if t < ARTISTS * GENRES else None}
              for t in range(ARTISTS * GENRES + 1)]
    invoices = {i: {"invoice_id": i, "customer_id": c, "invoice_date": d} for i, c, d, _ in sales if i != 7}
    return store(
        spark, track=tracks, invoice=list(invoices.values()), genre=[{"genre_id": g, "name": "g"} for g in range(GENRES)],
        album=[{"album_id": a, "title": "a", "artist_id": a} for a in range(ARTISTS)],
        artist=[{"artist_id": a, "name": "a"} for a in range(ARTISTS)],
        invoice_line=[{"invoice_line_id": n, "invoice_id": i, "track_id": t} for n, (i, _, _, t) in enumerate(sales)])


def known(sales):
    return [x for x in sales if x[0] != 7 and x[3] < ARTISTS * GENRES]


@pytest.mark.parametrize("support, confidence", [(0.03, 0.2), (0.05, 0.5), (0.02, 0.0)])
def test_basket_rules_equal_brute_force(db, sales, support, confidence):
    baskets = defaultdict(set)
    for invoice, _, _, track in known(sales):
        baskets[invoice].add(track % ARTISTS)
    held = Counter(s for b in baskets.values() for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    total, want = len(baskets), {}
    for group, n in held.items():
        for last in group if len(group) > 1 else ():
            rest = tuple(a for a in group if a != last)
            if n >= Fraction(str(support)) * total and n >= Fraction(str(confidence)) * held[rest]:
                want[rest, last] = (n, n / held[rest], n / held[rest] / (held[last,] / total))
    got = {(tuple(r.antecedent), r.consequent): (r.basket_count, r.confidence, r.lift)
           for r in patterns.artist_basket_rules(db, support, confidence).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_genre_orders_equal_brute_force(db, sales):
    bought = defaultdict(lambda: defaultdict(set))
    for _, customer, when, track in known(sales):
        bought[customer][track // ARTISTS].add(when.date())

    def follows(days, order):
        at = dt.date.min
        for genre in order:
            at = min((d for d in days.get(genre, ()) if d > at), default=None)
            if at is None:
                return False
        return True

    n = {o: sum(follows(d, o) for d in bought.values()) for k in range(1, GENRES + 1) for o in permutations(range(GENRES), k)}
    want = {o: (c, float(round(Fraction(100 * c, n[o[:-1]]) * 100 + Fraction(1, 10 ** 9)) / 100))
            for o, c in n.items() if len(o) > 1 and c >= 0.2 * len(bought)}
    got = {tuple(r.genre_ids): (r.customer_count, r.next_percent) for r in patterns.genre_purchase_sequences(db).collect()}
    assert got == want and max(map(len, want)) > 2


def test_nothing_sold(spark):
    assert patterns.artist_basket_rules(store(spark)).count() == 0
    assert patterns.genre_purchase_sequences(store(spark)).count() == 0


def test_customers_carry_only_sequences_that_can_be_frequent():
    assert patterns._longer([()], 3) == [(0,), (1,), (2,)]
    assert patterns._longer([(0,), (2,)], 3) == [(0, 2), (2, 0)]
    assert patterns._longer([(0, 1), (1, 2), (2, 0)], 3) == [(0, 1, 2), (1, 2, 0), (2, 0, 1)]
    assert patterns._longer([(0, 1), (2, 0)], 3) == [(2, 0, 1)]
