"""Jobs that search, learn or cut: compared with brute-force versions on small made-up stores."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from math import log

import pytest
from pyspark.sql import functions as F

from salescope.operators.graph import connected_components
from salescope.plans.breakdowns import cheapest_cuts, revenue_by_manager
from salescope.plans.duplicates import letters_and_digits, merge_duplicate_customers
from salescope.plans.loyalty import buying_streaks, customer_survival, predict_repeat_buyers
from salescope.sources.tables import load_tables
from salescope.streaming import jobs as stream_jobs
from tests.builders import customer, employee, invoice, line, tables, track, ts
from tests.oracle import data_dir


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "u bigint, v bigint")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}


def _near(a: str, b: str) -> bool:
    if not a or not b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_duplicate_customers_against_all_pairs(spark, scratch):
    rng = random.Random(5)

    def varied(text):
        i = rng.randrange(len(text))
        return rng.choice([text, text, text.upper(), f" {text}.", text[:i] + text[i + 1 :], text[:i] + "x" + text[i + 1 :], text[:i] + "é" + text[i:]])

    # Made-up people; a third of them share one address, and some values have no letters or digits at all.
    people = [(f"Ana{i}", "Öst Li", f"{rng.randint(1, 99)} Elm St", "Lund", f"mail{i * 37}@example.test") for i in range(60)]
    people += [("Bo", f"Ek{i * 11}", "1 Main St", "Town", f"bo{i * 53}@example.test") for i in range(40)] + [("-", "!", "?", ".", "a@example.test")] * 3
    rows = []
    for n in range(260):
        first, last, address, city, email = people[n] if n < len(people) else map(varied, rng.choice(people))
        rows.append((n + 1, first, last, None, address, city, None, "Chile", None, None, None, email, None))
    t = tables(spark, store_customer=rows, invoice=[invoice(i, i % 270, ts(2020, 1)) for i in range(1, 400)])
    kept = {r["customer_id"]: r["kept_id"] for r in merge_duplicate_customers(t, scratch).collect()}

    features = {r[0]: tuple(map(letters_and_digits, (r[1] + r[2], r[4] + r[5], r[11]))) for r in rows}
    root = {i: i for i in features}
    for a, b in combinations(features, 2):
        if sum(map(_near, features[a], features[b])) >= 2 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    sizes = Counter(root.values())
    assert kept == {i: r for i, r in root.items() if sizes[r] > 1} and len(kept) > 100
    assert {r["customer_id"] for r in spark.read.parquet(f"{scratch}/store_customer").collect()} == {i for i, r in root.items() if i == r}
    moved = {r["invoice_id"]: r["customer_id"] for r in spark.read.parquet(f"{scratch}/invoice").collect()}
    assert moved == {i: root.get(i % 270, i % 270) for i in range(1, 400)}


def test_cleaned_features():
    assert letters_and_digits(" Ｍüller-Lüdenscheidt №5 ") == "mullerludenscheidtno5"
    assert letters_and_digits("東京 1-2") == "東京12" and letters_and_digits("?!") == ""


def test_managers_answer_for_everyone_below_even_in_a_circle(spark):
    def staff(i, above):
        return (*employee(i)[:4], above, *employee(i)[5:])

    t = tables(
        spark, employee=[staff(1, 2), staff(2, 3), staff(3, 1), staff(4, 1), staff(5, 99), staff(6, None)],
        store_customer=[customer(1, "Chile", 4), customer(2, "Chile", 4), customer(3, "Chile", 5), customer(4, "Chile", None), customer(5, "Chile", 2)],
        invoice=[invoice(i, i, ts(2020, 1)) for i in range(1, 5)] + [invoice(9, 1, ts(2020, 2))],
        invoice_line=[line(1, 1, 1, 1), line(2, 2, 1, None), line(3, 3, 1, None), line(4, 4, 1, 8), line(5, 9, 1, 2), line(5, 9, 1, 2)],
    )
    got = {r["employee_id"]: (r["n_customers"], r["revenue"]) for r in revenue_by_manager(t).collect()}
    assert got == {1: (2, 5.0), 2: (2, 5.0), 3: (2, 5.0), 4: (2, 5.0), 5: (1, None), 6: (0, None)}


def test_streaks_break_after_more_than_ninety_days(spark):
    # From 1 January 2021, 12:00: day 90 still belongs to the streak, day 181 no longer does.
    t = tables(
        spark, store_customer=[customer(1, "Chile")], invoice_line=[line(i, i, 1, i) for i in (1, 2, 3, 4)],
        invoice=[invoice(1, 1, ts(2021, 1)), invoice(2, 1, ts(2021, 4)), invoice(3, 1, ts(2021, 7)), invoice(4, 7, ts(2021, 7)), invoice(5, 1, ts(2021, 5))],
    )
    assert sorted(map(tuple, buying_streaks(t).collect())) == [(1, ts(2021, 1), ts(2021, 4), 2, 3.0), (1, ts(2021, 7), ts(2021, 7), 1, 3.0)]


def test_survival_counts_recent_customers_only_up_to_their_duration(spark):
    dates = {1: [ts(2020, 1, 31), ts(2020, 2, 29)], 2: [ts(2020, 1, 31), ts(2020, 2, 28)], 3: [ts(2022, 1), ts(2022, 4)]}
    bought = [(c, when) for c, days in dates.items() for when in days]
    t = tables(
        spark, store_customer=[customer(c, "Chile") for c in dates],
        invoice=[invoice(i, c, when) for i, (c, when) in enumerate(bought)], invoice_line=[line(i, i, 1, 1) for i in range(len(bought))],
    )
    rows = list(map(tuple, customer_survival(t).collect()))
    assert [r[:3] for r in rows] == [(0, 3, 1), (1, 2, 1), (2, 1, 0), (3, 1, 0)]
    assert [r[3] for r in rows] == pytest.approx([2 / 3, 1 / 3, 1 / 3, 1 / 3])


def _store_with(t, invoices):
    return replace(t, invoice=invoices, invoice_line=t.invoice_line.join(invoices.select("invoice_id"), "invoice_id", "left_semi").select(t.invoice_line.columns))


def test_repeat_buyers_held_against_the_purchases_that_followed(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    latest = t.invoice.agg(F.max("invoice_date")).first()[0]
    recent = F.col("invoice_date") > F.lit(latest - timedelta(days=90))
    chances = {r["customer_id"]: r["probability"] for r in predict_repeat_buyers(_store_with(t, t.invoice.where(~recent))).collect()}
    sold = t.invoice.where(recent).join(t.invoice_line, "invoice_id", "left_semi")
    returned = {r[0] for r in sold.select("customer_id").distinct().collect()} & set(chances)
    assert len(chances) > 1000 and all(0 <= p <= 1 for p in chances.values())
    assert sum(chances.values()) == pytest.approx(len(returned), rel=0.2)
    best = sorted(chances, key=chances.get)[-len(chances) // 10:]
    assert len(returned.intersection(best)) / len(best) >= 1.5 * len(returned) / len(chances)


def test_customers_silent_for_two_years_are_unlikely_to_return(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    latest = t.invoice.agg(F.max("invoice_date")).first()[0]
    silent = F.xxhash64("customer_id") % 2 == 0
    old = F.col("invoice_date") <= F.lit(latest - timedelta(days=730))
    chances = predict_repeat_buyers(_store_with(t, t.invoice.where(~silent | old)))
    mean = dict(chances.groupBy(silent).agg(F.avg("probability")).collect())
    assert mean[True] <= 0.4 * mean[False]


def test_repeat_buyers_of_a_new_store_and_of_customers_alike(spark):
    def chances(dates):
        bought = [(c, when) for c, days in dates.items() for when in days]
        return dict(map(tuple, predict_repeat_buyers(tables(
            spark, store_customer=[customer(c, "Chile") for c in dates if c != 9], invoice_line=[line(i, i, 1, 1) for i in range(len(bought))],
            invoice=[invoice(i, c, when) for i, (c, when) in enumerate(bought)] + [invoice(99, 8, min(when for _, when in bought))],
        )).collect()))

    assert chances({1: [ts(2022, 1)], 2: [ts(2022, 2)], 8: [], 9: [ts(2022, 2)]}) == {1: 0.5, 2: 0.5}
    # One period ago 1, 2 and 3 had just bought once; 1 and 2 came back. Overall (2 + 1) / (3 + 2).
    # Now 4 is like them, 3 has been silent for a period, and 1 and 2 have bought twice, as nobody had before.
    found = chances({1: [ts(2022, 1), ts(2022, 5)], 2: [ts(2022, 1), ts(2022, 5)], 3: [ts(2022, 1, 31)], 4: [ts(2022, 5)]})
    assert found == pytest.approx({1: 0.6, 2: 0.6, 3: 0.6, 4: (2 + 0.6) / 4})


def test_cuts_are_the_cheapest_of_all(spark):
    rng = random.Random(6)
    for _ in range(60):
        values = [Fraction(rng.choice([1, 1, 2, 5, 9])) for _ in range(rng.randint(1, 8))]
        n = len(values)
        v = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * max(n - 1, 1))

        def cost(cuts):
            bounds = [0, *cuts, n]
            runs = [values[a:b] for a, b in zip(bounds, bounds[1:])]
            return sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs) + len(cuts) * Fraction(3 * log(n)) * v

        every = [cuts for k in range(n) for cuts in combinations(range(1, n), k)]
        assert cheapest_cuts(values) == min(every, key=lambda cuts: (cost(cuts), len(cuts), cuts))


def test_daily_sales_count_a_line_once_however_late_its_copy_comes(spark, scratch):
    t = load_tables(spark, data_dir("odd"))
    expected = t.invoice_line.dropDuplicates(["invoice_line_id"]).join(t.invoice, "invoice_id").groupBy(
        F.to_date("invoice_date").alias("sale_date")
    ).agg(F.countDistinct("invoice_id"), F.sum("quantity"), F.round(F.sum(F.col("unit_price") * F.col("quantity")), 2).cast("double"))
    inbox = f"{scratch}/inbox"
    halves = [t.invoice_line.where("invoice_line_id % 3 > 0"), t.invoice_line.where("invoice_line_id % 5 < 3"), t.invoice_line]
    for part in halves:  # most lines arrive again, in later runs
        part.coalesce(2).write.mode("append").parquet(inbox)
        result = stream_jobs.run_daily_sales_stream(spark, t, inbox, f"{scratch}/out", "*.parquet", max_files_per_trigger=1)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))
