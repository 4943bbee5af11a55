"""The three shared views: sales by country, monthly sales and product sales.

Other reports build on these, and ``register_sales_views`` publishes them under fixed names so
that ad-hoc SQL can use them too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.calendar import month_from_key, year_from_key
from salescope.functions.money import money
from salescope.plans.shared import customer_sales, invoice_sales, product_dimension, shared_aggregate, track_totals
from salescope.sources.tables import SalesTables

VIEW_NAMES = ("v_sales_by_country", "v_monthly_sales", "v_product_sales")


def country_totals(t: SalesTables) -> DataFrame:
    """Exact per-country totals: country, n_customers, n_invoices, revenue (decimal)."""
    return shared_aggregate(t, "country_totals", _country_totals)


def _country_totals(t: SalesTables) -> DataFrame:
    return customer_sales(t).groupBy("country").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("n_invoices").alias("n_invoices"),
        F.sum("revenue").alias("revenue"),
    )


def sales_by_country(t: SalesTables) -> DataFrame:
    """Buying customers, invoices and revenue per customer country.

    Lines need an existing invoice and customer. The country is used as stored: null is one
    group and differently spelled variants stay apart. Ordered by revenue, then country.
    """
    return country_totals(t).select(
        "country", "n_customers", "n_invoices", money("revenue").alias("revenue")
    ).orderBy(F.desc("revenue"), F.asc_nulls_first("country"))


def month_totals(t: SalesTables) -> DataFrame:
    """Exact per-month totals: year_month, n_invoices, units_sold, revenue (decimal)."""
    return shared_aggregate(t, "month_totals", _month_totals)


def _month_totals(t: SalesTables) -> DataFrame:
    return invoice_sales(t).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
    )


def monthly_sales(t: SalesTables) -> DataFrame:
    """Invoices, units and revenue per calendar month with sales, ordered by month.

    Lines need an existing invoice; customers are not consulted. A month without lines has no row.
    """
    return month_totals(t).select(
        "year_month", "n_invoices", "units_sold", money("revenue").alias("revenue")
    ).orderBy("year_month")


def monthly_sales_with_calendar(t: SalesTables) -> DataFrame:
    """``monthly_sales`` plus the integer year and month of each row."""
    return monthly_sales(t).withColumns(
        {"year": year_from_key("year_month"), "month": month_from_key("year_month")}
    )


def product_totals(t: SalesTables) -> DataFrame:
    """Exact per-track totals for sold tracks that exist, with artist and genre where known."""
    return shared_aggregate(t, "product_totals", _product_totals)


def _product_totals(t: SalesTables) -> DataFrame:
    per_track = track_totals(t)
    return per_track.join(product_dimension(t), "track_id").select(
        "track_id", "track_name", "artist_name", "genre", "album_id", "artist_id", "genre_id",
        "media_type_id", "units_sold", "revenue",
    )


def product_sales(t: SalesTables) -> DataFrame:
    """Units and revenue per sold track, with its artist and genre where known."""
    return product_totals(t).select(
        "track_id", "track_name", "artist_name", "genre", "units_sold",
        money("revenue").alias("revenue"),
    )


def register_sales_views(t: SalesTables) -> DataFrame:
    """Build the three shared aggregates, register them as temporary views and report their row counts.

    The aggregates are stored, so later queries on the views read no lines again. The views keep these
    figures until they are registered again, which replaces them by those of the tables as they are
    then. The input tables are never written.
    """
    prepared = prepare(t)
    views = {
        "v_sales_by_country": sales_by_country(prepared),
        "v_monthly_sales": monthly_sales_with_calendar(prepared),
        "v_product_sales": product_sales(prepared),
    }
    counts = None
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def prepare(t: SalesTables) -> SalesTables:
    """A copy of ``t`` whose reports share their aggregates: each is computed and stored when first
    asked for. Reports on the original tables, or on tables loaded later, never see these copies.
    """
    prepared = t.replace()
    prepared.shared["store"] = True
    if "versions" in t.shared:
        prepared.shared["versions"] = t.shared["versions"]
    return prepared
