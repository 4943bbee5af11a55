"""CSV reports, cleaning and quarantine outputs, the batch export, stream restarts and the
monthly-sales upsert store."""

from __future__ import annotations

import os
import random
import shutil
from decimal import Decimal
from glob import glob

from pyarrow import parquet
from pyspark.sql import functions as F
from salescope.plans import views
from salescope.sources.csv import read_csv, write_csv
from salescope.sources.tables import load_tables
from salescope.streaming import jobs as stream_jobs
from salescope.streaming.upsert import MonthlySalesStore
from tests.oracle import data_dir


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up names chosen to exercise quoting, accents and outer spaces.
    data = [
        ('He said "hi"', "a,b", Decimal("1.50"), 1),
        (" Beyoncé ", None, Decimal("0.00"), 2),
        ("tab\tin", "", None, 3),
        (None, "x", Decimal("-2.25"), 4),
    ]
    df = spark.createDataFrame(data, "name string, note string, price decimal(12,2), n bigint")
    folder = f"{scratch}/report"
    write_csv(df, folder)
    raw = b"".join(open(os.path.join(folder, f), "rb").read() for f in sorted(os.listdir(folder)) if f.endswith(".csv"))
    assert raw.startswith(b"name,note,price,n\r\n")
    assert b'"He said ""hi"""' in raw
    back = read_csv(spark, folder, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_line_break_inside_a_value_round_trips(spark, scratch):
    df = spark.createDataFrame([("line\nbreak", 1), ("", 2), (None, 3)], "v string, n bigint")
    write_csv(df, f"{scratch}/lb")
    assert sorted(read_csv(spark, f"{scratch}/lb", df.schema).collect(), key=str) == sorted(df.collect(), key=str)


def test_writing_again_leaves_only_the_new_rows_in_the_folder(spark, scratch):
    folder = f"{scratch}/r"
    write_csv(spark.createDataFrame([(1,), (2,)], "x bigint"), folder)
    write_csv(spark.createDataFrame([(3,)], "x bigint"), folder)
    assert [r.x for r in spark.read.csv(folder, header=True).collect()] == ["3"]


def _split_line_files(spark, location, folder, parts):
    lines = spark.read.parquet(f"{location}/invoice_line.parquet")
    bucket = F.pmod(F.xxhash64("invoice_line_id", "track_id", "quantity"), F.lit(parts))
    paths = []
    for b in range(parts):
        path = f"{folder}/staging/invoice_line_{b}"
        lines.where(bucket == b).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _deliver(src_folder, dest, name):
    os.makedirs(dest, exist_ok=True)
    part = [f for f in os.listdir(src_folder) if f.endswith(".parquet")][0]
    os.link(os.path.join(src_folder, part), os.path.join(dest, f"{name}.parquet"))


def test_streams_resume_without_loss_or_double_count(spark, scratch):
    location = data_dir("sf0.001")
    t = load_tables(spark, location)
    parts = _split_line_files(spark, location, scratch, 4)
    inbox = f"{scratch}/inbox"
    runners = {
        "monthly": (stream_jobs.run_monthly_sales_stream, views.monthly_sales(t)),
        "country": (stream_jobs.run_country_sales_stream, views.sales_by_country(t)),
        "product": (stream_jobs.run_product_sales_stream, views.product_sales(t)),
    }
    for i in (0, 1):
        _deliver(parts[i], inbox, f"invoice_line_{i}")
    for name, (run, _) in runners.items():
        run(spark, t, inbox, f"{scratch}/{name}", max_files_per_trigger=1)
    for i in (2, 3):
        _deliver(parts[i], inbox, f"invoice_line_{i}")
    for name, (run, expected) in runners.items():
        got = run(spark, t, inbox, f"{scratch}/{name}", max_files_per_trigger=1)
        assert sorted(got.collect()) == sorted(expected.collect()), name
        # A rerun with nothing new changes nothing.
        again = run(spark, t, inbox, f"{scratch}/{name}", max_files_per_trigger=1)
        assert sorted(again.collect()) == sorted(expected.collect()), name


def test_upsert_store_tracks_monthly_sales_through_any_delivery_order(spark, scratch):
    location = data_dir("odd")
    t = load_tables(spark, location)
    n = 3
    inv_b = {b: t.invoice.where(F.pmod(F.xxhash64("invoice_id"), F.lit(n)) == b) for b in range(n)}
    line_b = {b: t.invoice_line.where(F.pmod(F.xxhash64("invoice_line_id", "quantity"), F.lit(n)) == b) for b in range(n)}
    order = [1, 2, 1, 0]
    random.Random(5).shuffle(order)
    store = MonthlySalesStore(spark, f"{scratch}/store", ids_per_range=400)
    delivered = set()
    for b in order:
        store.merge(b, inv_b[b], line_b[b])
        delivered.add(b)
        so_far = t.replace(
            invoice=t.invoice.where(F.pmod(F.xxhash64("invoice_id"), F.lit(n)).isin(*delivered)),
            invoice_line=t.invoice_line.where(F.pmod(F.xxhash64("invoice_line_id", "quantity"), F.lit(n)).isin(*delivered)),
        )
        assert sorted(store.monthly_sales().collect()) == sorted(views.monthly_sales(so_far).collect())


def test_upsert_recovers_from_a_merge_that_stopped_half_way(spark, scratch, monkeypatch):
    t = load_tables(spark, data_dir("odd"))
    store = MonthlySalesStore(spark, f"{scratch}/store", ids_per_range=400)
    early = t.invoice_line.where("invoice_line_id % 2 = 0")
    store.merge(1, t.invoice, early)
    replace = store._replace
    monkeypatch.setattr(store, "_replace", lambda rows, table, *parts: table == store.deliveries and replace(rows, table, *parts))
    late = t.invoice_line.where("invoice_line_id % 2 = 1")
    store.merge(2, t.invoice.limit(0), late)  # writes the delivery, but not the monthly table
    monkeypatch.undo()
    store.merge(2, t.invoice.limit(0), late)
    assert sorted(store.monthly_sales().collect()) == sorted(views.monthly_sales(t).collect())


def test_upsert_leaves_untouched_ranges_alone(spark, scratch):
    t = load_tables(spark, data_dir("odd"))
    store = MonthlySalesStore(spark, f"{scratch}/store", ids_per_range=400)
    store.merge(1, t.invoice, t.invoice_line)
    before = {f: os.stat(f).st_mtime_ns for f in glob(f"{store.monthly}/id_range=*/*.parquet")}
    store.merge(2, t.invoice.limit(0), t.invoice_line.where("invoice_id < 400").limit(5))
    after = set(glob(f"{store.monthly}/id_range=*/*.parquet"))
    assert len(before) > 2 and {f for f in before if "id_range=0/" not in f} <= after
    assert not {f for f in before if "id_range=0/" in f} & after
