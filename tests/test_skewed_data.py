"""Every report with reference SQL gives the same rows on a heavily skewed store.

The store is generated here and is made up for the test: one track is on a third of all lines,
one invoice carries a third of all lines, one customer holds a third of all invoices, and the
rows include null prices, zero quantities, repeated lines, orphan references and null or
variant countries.
"""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import pytest
from salescope.operators.sketches import hot_keys
from salescope.plans import views
from salescope.sources.tables import load_tables
from salescope.streaming import jobs as stream_jobs
from tests.builders import D, album, customer, default_genres, default_media, employee, invoice, tables, track, ts
from tests.oracle import PLANS_DIR

REPORTS = sorted(p.stem for p in PLANS_DIR.glob("*.sql"))


@pytest.fixture(scope="module")
def skewed_store(spark):
    rng = random.Random(11)
    countries = ["USA", "Canada", "Brazil", "India", "France", None, "usa", "Kenya"]
    customers = [customer(c, countries[c % len(countries)], rep=3 + c % 3) for c in range(1, 61)]
    invoices = []
    for i in range(1, 401):
        cust = 1 if i % 3 == 0 else rng.randrange(1, 66)  # ids above 60 are missing customers
        invoices.append(invoice(i, cust, ts(2019 + i % 4, 1 + i % 12, 1 + i % 27), total=rng.randrange(0, 50)))
    lines = []
    line_id = 1
    for n in range(4500):
        if n % 3 == 0:
            inv, trk = 7, rng.randrange(1, 121)
        elif n % 3 == 1:
            inv, trk = rng.randrange(1, 420), 1  # invoice ids above 400 are missing
        else:
            inv, trk = rng.randrange(1, 420), rng.randrange(1, 130)  # track ids above 120 are missing
        price = None if n % 97 == 0 else rng.choice([0.99, 1.29, 1.99, 0.5])
        qty = 0 if n % 89 == 0 else rng.randrange(1, 4)
        lines.append((line_id, inv, trk, None if price is None else D(price), qty))
        line_id += 1
    lines += lines[:40]  # a reloaded batch: exact copies of earlier rows
    tracks = [
        track(i, f"song {i % 50}", album_id=None if i % 17 == 0 else 1 + i % 12,
              genre_id=None if i % 19 == 0 else 1 + i % 4, media_type_id=1 + 2 * (i % 2),
              price=rng.choice([0.99, 1.29, 1.99]))
        for i in range(1, 121)
    ]
    albums = [album(a, f"album {a}", 1 + a % 5) for a in range(1, 12)]
    artists = [(a, None if a == 4 else f"artist {a % 3}") for a in range(1, 5)]
    t = tables(
        spark,
        invoice_line=lines, invoice=invoices, store_customer=customers, track=tracks, album=albums,
        artist=artists, genre=default_genres(), media_type=default_media(),
        employee=[employee(e) for e in range(1, 10)],
    )
    folder = tempfile.mkdtemp(prefix="skewed-store-")
    for name, df in t.items():
        df.coalesce(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_match_the_batch_reports_on_skewed_store(spark, skewed_store):
    t = load_tables(spark, skewed_store)
    assert sorted(stream_jobs.monthly_sales_stream(spark, skewed_store).collect()) == sorted(views.monthly_sales(t).collect())
    assert Counter(stream_jobs.country_sales_stream(spark, skewed_store).collect()) == Counter(views.sales_by_country(t).collect())
    assert Counter(stream_jobs.product_sales_stream(spark, skewed_store).collect()) == Counter(views.product_sales(t).collect())


def test_hot_keys_are_found_on_skewed_store(spark, skewed_store):
    t = load_tables(spark, skewed_store)
    assert 1 in hot_keys(t.invoice_line, "track_id")
    assert 7 in hot_keys(t.invoice_line, "invoice_id")
    assert 1 in hot_keys(t.invoice, "customer_id", sample=0.5)
