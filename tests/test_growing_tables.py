"""Reports whose tasks, shuffles and broadcasts must not grow with the tables. All rows are made up."""

from __future__ import annotations
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from salescope.operators import quality
from salescope.operators.joins import join_exploded
from salescope.plans.breakdowns import sales_cube
from salescope.plans.duplicates import similar_values
from salescope.plans.profiling import invoice_total_mismatches
from tests.builders import invoice, line, tables, ts
from tests.small_store import small_store


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_an_invoice_of_many_lines_is_added_up_in_shares(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 50)
    lines = [line(i, 1, 1, 1.00) for i in range(300)] + [line(300, 2, 1, 2.00)]
    store = tables(spark, invoice=[invoice(1, 1, ts(2020, 1), 301), invoice(2, 1, ts(2020, 1), 2)], invoice_line=lines + lines)
    found = invoice_total_mismatches(store)
    assert plan(found).count("REPARTITION_BY_NUM") == 3
    assert [tuple(row) for row in found.collect()] == [(1, Decimal(301), Decimal(300), Decimal(1))]


def test_cube_repeats_no_customer_rows_for_its_levels(spark):
    expanded = [row for row in plan(sales_cube(small_store(spark))).splitlines() if "Expand" in row]
    assert expanded and not any("customer_id" in row for row in expanded)


def test_exploded_rows_are_not_broadcast(spark):
    few = spark.range(3)
    many = few.select("id", F.explode(F.sequence(F.lit(1), F.lit(50))).alias("n"))
    joined = join_exploded(many, few, "id")
    assert joined.count() == 150 and "Broadcast" not in plan(joined)
    values = spark.createDataFrame([("anna",), ("ana",), ("otto",)], "value string")
    near = similar_values(values)
    assert {row["value"]: set(row["near"]) for row in near.collect()} == {"anna": {"anna", "ana"}, "ana": {"ana", "anna"}, "otto": {"otto"}}
    assert "SortMergeJoin [key" in plan(near)
