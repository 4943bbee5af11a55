"""Properties of the reusable operators: exact rounding, distributed running sums, sketches,
skew-splitting joins and the checked loader."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from salescope.functions.money import percent, rounded_ratio
from salescope.operators.cumulative import with_global_running_sum
from salescope.operators.joins import join_splitting_hot_keys
from salescope.operators.sketches import frequent_values, heavy_hitters
from salescope.sources.tables import TableSchemaError, load_tables, read_table
from tests.oracle import data_dir

cents = st.integers(min_value=-10**14, max_value=10**14)


def expected_ratio(num_cents: int, den_cents: int, factor: int) -> float | None:
    if den_cents == 0:
        return None
    exact = Decimal(num_cents) * factor / Decimal(den_cents)
    return float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=40), st.sampled_from([1, 100]))
def test_rounded_ratio_is_exact(spark, pairs, factor):
    df = spark.createDataFrame(
        [(Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs], "n decimal(18,2), d decimal(18,2)"
    )
    got = [r[0] for r in df.select(rounded_ratio("n", "d", factor=factor)).collect()]
    assert got == [expected_ratio(n, d, factor) for n, d in pairs]


def test_percent_handles_the_half_point(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("8.00")), (Decimal("0.01"), Decimal("0.00"))], "a decimal(12,2), b decimal(12,2)")
    assert [r[0] for r in df.select(percent("a", "b")).collect()] == [12.5, None]


def test_global_running_sum_equals_a_single_window(spark):
    rng = random.Random(7)
    data = [(i, None if i % 17 == 0 else Decimal(rng.choice([1, 1, 1, 2, 5, 90])) / 4) for i in range(500)]
    df = spark.createDataFrame(data, "k long, v decimal(12,2)")
    order = [F.desc_nulls_last("v"), F.asc("k")]
    got = {r["k"]: (r["running"], r["total"]) for r in with_global_running_sum(df, order, "v", slices=7).collect()}
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = sum(v for _, v in data if v is not None)
    expected = {r["k"]: (r["running"], total) for r in df.withColumn("running", F.sum("v").over(w)).collect()}
    assert got == expected


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    keys = [1] * 3000 + [2] * 900 + [3] * 400 + [rng.randrange(10, 5000) for _ in range(5700)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(6)
    n = len(keys)
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    capacity = 50
    est = {r["k"]: r["est"] for r in heavy_hitters(df, "k", capacity).collect()}
    for k, e in est.items():
        assert exact[k] - n / (capacity + 1) <= e <= exact[k]
    found = {r["k"]: r["est"] for r in frequent_values(df, "k", 0.05, 0.01).collect()}
    assert {k for k, c in exact.items() if c >= 0.05 * n} <= set(found)
    assert all(exact[k] >= 0.04 * n for k in found)


def test_split_join_matches_plain_join(spark):
    fact = spark.createDataFrame([(i, 1 if i % 3 else (None if i % 7 == 0 else i % 11)) for i in range(300)], "id long, k long")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(0, 9)], "k long, name string")
    for how in ("inner", "left", "left_anti", "left_semi"):
        cols = sorted(fact.join(dim, "k", how).columns)
        want = sorted(tuple(r) for r in fact.join(dim, "k", how).select(*cols).collect())
        for hot in (None, [1], [1, 5, 99], []):
            joined = join_splitting_hot_keys(fact, dim, "k", how, hot=hot, fraction=0.2)
            assert sorted(tuple(r) for r in joined.select(*cols).collect()) == want, (how, hot)


def test_loader_rejects_missing_and_mistyped_tables(spark, scratch):
    good = data_dir("sf0.001")
    for name in ("invoice", "store_customer", "track", "album", "artist", "genre", "media_type", "employee"):
        spark.read.parquet(f"{good}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(TableSchemaError, match="invoice_line"):
        load_tables(spark, scratch)
    lines = spark.read.parquet(f"{good}/invoice_line.parquet").withColumn("quantity", F.col("quantity").cast("string"))
    lines.write.parquet(f"{scratch}/invoice_line.parquet")
    with pytest.raises(TableSchemaError, match="quantity"):
        load_tables(spark, scratch)


def test_loader_rejects_one_part_file_that_lacks_or_mistypes_a_column(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/invoice_line.parquet")
    for name, change in (("absent", lines.drop("quantity")), ("mistyped", lines.withColumn("quantity", F.lit("1")))):
        path = f"{scratch}/{name}/invoice_line.parquet"
        lines.repartition(3).write.parquet(path)
        assert read_table(spark, f"{scratch}/{name}", "invoice_line").count() == lines.count()
        change.coalesce(1).write.mode("append").parquet(path)
        for _ in range(2):
            with pytest.raises(TableSchemaError, match="quantity"):
                read_table(spark, f"{scratch}/{name}", "invoice_line")


def test_loader_keeps_values_as_stored(spark):
    t = load_tables(spark, data_dir("odd"))
    raw = spark.read.parquet(f"{data_dir('odd')}/store_customer.parquet")
    assert t.store_customer.count() == raw.count()
    assert t.store_customer.exceptAll(raw.select(*t.store_customer.columns)).count() == 0


def test_ntile_matches_sql_semantics(spark):
    from salescope.plans.customers import _ntile

    def sql_ntile(p, n, k):
        q, r = divmod(n, k)
        sizes = [q + 1] * r + [q] * (k - r)
        edge = 0
        for tile, size in enumerate(sizes, start=1):
            edge += size
            if p <= edge:
                return tile

    cases = [(p, n) for n in range(1, 13) for p in range(1, n + 1)]
    df = spark.createDataFrame(cases, "p long, n long")
    got = [r[0] for r in df.select(_ntile("p", "n", 5)).collect()]
    assert got == [sql_ntile(p, n, 5) for p, n in cases]


def test_scale_settings_follow_the_input():
    from salescope.session import scale_settings

    small, large, huge = (scale_settings(n) for n in (10**6, 10**13, 10**17))
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(huge["spark.sql.shuffle.partitions"]) == 10**17 // (256 * 1024 * 1024)
    assert 200 < int(large["spark.sql.shuffle.partitions"]) < int(huge["spark.sql.shuffle.partitions"])
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_table_bytes_measures_the_store(spark):
    from salescope.session import table_bytes

    assert table_bytes(spark, data_dir("sf0.001")) > 0


@pytest.mark.parametrize("fmt", ["orc", "json"])
def test_loader_reads_other_formats(spark, scratch, fmt):
    from salescope.plans import views

    source = load_tables(spark, data_dir("sf0.001"))
    for name, df in source.items():
        df.write.format(fmt).save(f"{scratch}/{name}.{fmt}")
    loaded = load_tables(spark, scratch, fmt)
    assert sorted(views.monthly_sales(loaded).collect()) == sorted(views.monthly_sales(source).collect())
