"""Approximate answers for very large data: distinct buyers, heavy-hitter tracks and invoice-value
quantiles. Each uses a mergeable summary, so partial results combine map-side and the shuffle
carries sketches instead of raw keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.sketches import approx_distinct, approx_quantiles, frequent_values
from salescope.plans.shared import invoice_countries, lines_by
from salescope.sources.tables import SalesTables


def approx_buyers_by_country(t: SalesTables, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buying customers per country (same groups as sales by country).

    Lines are reduced to one row per invoice, given their customer and country, and each country
    keeps a HyperLogLog sketch of customer ids. With ``lg_k=14`` the relative standard error is
    about 0.8%, and small groups are counted exactly (the sketch stores them as a coupon list).
    """
    invoiced = t.invoice_line.select("invoice_id").distinct()
    buyers = invoiced.join(invoice_countries(t), "invoice_id")
    return (
        buyers.groupBy("country")
        .agg(approx_distinct("customer_id", lg_k).alias("approx_customers"))
        .orderBy(F.asc_nulls_first("country"))
    )


def approx_top_tracks(t: SalesTables, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Heavy-hitter tracks: every track on at least ``phi`` of all lines (unknown tracks included),
    none below ``phi - eps``, each with a line count within ``eps`` of all lines."""
    found = frequent_values(t.invoice_line, "track_id", phi, eps)
    return found.select("track_id", F.col("est").alias("est_lines")).orderBy(F.desc("est_lines"), "track_id")


def approx_invoice_value_quantiles(
    t: SalesTables, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 1000
) -> DataFrame:
    """Approximate quantiles of invoice value (sum of its lines' revenue, repeats included).

    ``accuracy=1000`` bounds the rank error by 0.1% of the number of invoices.
    """
    values = lines_by(t.invoice_line, ["invoice_id"]).where(F.col("revenue").isNotNull())
    q = values.agg(approx_quantiles("revenue", probabilities, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("_q").alias("v"))
    return q.select(F.inline(pairs)).select(
        F.col("p").cast("double").alias("p"), F.col("v").cast("double").alias("invoice_value")
    )
