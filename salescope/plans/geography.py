"""Revenue by geography: country KPIs and shares, world regions, per-country series and rankings.

Countries are used exactly as stored on the customer: a null country is its own group and
variant spellings ('USA', 'usa', 'USA ') are different groups. Regions come from a fixed map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import month_from_key, month_name, year_from_key
from salescope.functions.geography import region_of
from salescope.functions.money import money, percent, rounded_ratio
from salescope.operators.ranking import top_k, top_n_per_group
from salescope.operators.series import seasonal_profile, with_growth, with_running_total
from salescope.plans.shared import country_line_sales, customer_sales, invoice_sales, track_genres
from salescope.plans.views import country_totals
from salescope.sources.tables import SalesTables

def _country_order():
    return [F.desc("revenue"), F.asc_nulls_first("country")]


def country_kpis(t: SalesTables) -> DataFrame:
    """Per country: buyers, invoices, revenue, revenue per buyer and average invoice value.

    Both ratios divide the exact revenue and are then rounded (0.05 over 2 invoices gives 0.03).
    """
    return (
        country_totals(t)
        .select(
            "country", "n_customers", "n_invoices", money("revenue").alias("revenue"),
            rounded_ratio("revenue", "n_customers").alias("revenue_per_customer"),
            rounded_ratio("revenue", "n_invoices").alias("avg_invoice_value"),
        )
        .orderBy(F.desc("revenue_per_customer"), F.asc_nulls_first("country"))
    )


def country_revenue_share(t: SalesTables) -> DataFrame:
    """Each country's share of total revenue and the cumulative share down the ranking.

    There is one row per country, a number bounded by the world's countries (plus variant
    spellings), so the running sum and the grand total are windows over those few rows.
    """
    totals = country_totals(t).withColumn("_total", F.sum("revenue").over(Window.partitionBy()))
    ranked = with_running_total(totals, "revenue", _country_order(), out="_running")
    return (
        ranked.select(
            "country", money("revenue").alias("revenue"),
            percent("revenue", "_total").alias("share_percent"),
            percent("_running", "_total").alias("cumulative_share_percent"),
        )
        .orderBy(*_country_order())
    )


def revenue_by_region(t: SalesTables) -> DataFrame:
    """Country sales rolled up into world regions; unmapped, null and variant countries are
    'Unmapped'."""
    return (
        country_totals(t)
        .groupBy(region_of("country").alias("region"))
        .agg(
            F.sum("n_customers").alias("n_customers"),
            F.sum("n_invoices").alias("n_invoices"),
            F.sum("revenue").alias("revenue"),
        )
        .select("region", "n_customers", "n_invoices", money("revenue").alias("revenue"))
        .orderBy(F.desc("revenue"), "region")
    )


def _country_genre_sales(t: SalesTables) -> DataFrame:
    """Exact revenue and units per (country, genre_id, genre) over lines with an existing invoice,
    customer, track and genre. Lines are combined per (country, track) before the track join."""
    per_track = country_line_sales(t, ["track_id"])
    return (
        per_track.join(track_genres(t), "track_id")
        .groupBy("country", "genre_id", "genre")
        .agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"))
    )


def _genre_order():
    return [F.desc("revenue"), F.asc("genre"), F.asc("genre_id")]


def top_genres_per_country(t: SalesTables, n: int = 3) -> DataFrame:
    """The n best genres inside every customer country."""
    ranked = top_n_per_group(_country_genre_sales(t), ["country"], _genre_order(), n, "genre_rank")
    return ranked.select("country", "genre_rank", "genre", money("revenue").alias("revenue")).orderBy(
        F.asc_nulls_first("country"), "genre_rank"
    )


def top_genres_in_top_countries(t: SalesTables, countries: int = 3, n: int = 3) -> DataFrame:
    """The n best genres inside each of the ``countries`` highest-revenue countries.

    A null country can take a top slot; it then matches nothing (plain equality) and adds no rows.
    """
    leaders = top_k(country_totals(t), _country_order(), countries).select("country")
    sales = _country_genre_sales(t).join(F.broadcast(leaders), "country", "left_semi")
    ranked = top_n_per_group(sales, ["country"], _genre_order(), n, "genre_rank")
    return ranked.select("country", "genre_rank", "genre", money("revenue").alias("revenue")).orderBy(
        "country", "genre_rank"
    )


def best_track_per_country(t: SalesTables) -> DataFrame:
    """The single best-selling track of each customer country."""
    per_track = country_line_sales(t, ["track_id"]).join(
        t.track.select("track_id", F.col("name").alias("track_name")), "track_id"
    )
    order = [F.desc_nulls_last("revenue"), F.desc("units_sold"), F.asc("track_name"), F.asc("track_id")]
    best = top_n_per_group(per_track, ["country"], order, 1, "_rank")
    return best.select(
        "country", "track_name", "units_sold", money("revenue").alias("revenue")
    ).orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("country"))


def revenue_by_country_and_genre(t: SalesTables) -> DataFrame:
    """Revenue and units for every (customer country, genre) with lines."""
    return _country_genre_sales(t).select(
        "country", "genre", "units_sold", money("revenue").alias("revenue")
    ).orderBy(F.asc_nulls_first("country"), F.desc("revenue"), "genre")


def _country_month_totals(t: SalesTables) -> DataFrame:
    """Exact invoices, units and revenue per (country, year_month).

    Invoices are combined per (customer, month) before the customer join, so a customer holding
    many invoices reaches the join as at most one row per month. Invoices are one row each, so
    their count is a plain row count.
    """
    per_customer_month = invoice_sales(t).groupBy("customer_id", "year_month").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
    )
    located = per_customer_month.join(t.store_customer.select("customer_id", "country"), "customer_id")
    return located.groupBy("country", "year_month").agg(
        F.sum("n_invoices").alias("n_invoices"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
    )


def monthly_sales_by_country(t: SalesTables) -> DataFrame:
    """Invoices, units and revenue per customer country and calendar month with sales."""
    return _country_month_totals(t).select(
        "country", "year_month", "n_invoices", "units_sold", money("revenue").alias("revenue")
    ).orderBy(F.asc_nulls_first("country"), "year_month")


def country_month_over_month_growth(t: SalesTables) -> DataFrame:
    """Month-over-month change and growth within each country's own monthly series."""
    grown = with_growth(
        _country_month_totals(t), "revenue", ["year_month"], keys=["country"],
        previous="previous_month_revenue", change="change_amount", growth="mom_growth_percent",
    )
    return grown.select(
        "country", "year_month", money("revenue").alias("revenue"),
        money("previous_month_revenue").alias("previous_month_revenue"),
        money("change_amount").alias("change_amount"), "mom_growth_percent",
    ).orderBy(F.asc_nulls_first("country"), "year_month")


def country_cumulative_revenue(t: SalesTables) -> DataFrame:
    """Running revenue total within each country's monthly series; never resets."""
    running = with_running_total(
        _country_month_totals(t), "revenue", ["year_month"], keys=["country"], out="cumulative_revenue"
    )
    return running.select(
        "country", "year_month", money("revenue").alias("revenue"),
        money("cumulative_revenue").alias("cumulative_revenue"),
    ).orderBy(F.asc_nulls_first("country"), "year_month")


def _region_month_totals(t: SalesTables) -> DataFrame:
    return (
        _country_month_totals(t)
        .groupBy(region_of("country").alias("region"), "year_month")
        .agg(
            F.sum("n_invoices").alias("n_invoices"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue").alias("revenue"),
        )
    )


def monthly_sales_by_region(t: SalesTables) -> DataFrame:
    """Invoices, units and revenue per world region and calendar month with sales."""
    return _region_month_totals(t).select(
        "region", "year_month", "n_invoices", "units_sold", money("revenue").alias("revenue")
    ).orderBy("region", "year_month")


def region_year_over_year_growth(t: SalesTables) -> DataFrame:
    """Yearly revenue per region with growth against the region's previous year with sales."""
    yearly = (
        _region_month_totals(t)
        .groupBy("region", year_from_key("year_month").alias("year"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    grown = with_growth(yearly, "revenue", ["year"], keys=["region"], growth="yoy_growth_percent")
    return grown.select(
        "region", "year", money("revenue").alias("revenue"), "yoy_growth_percent"
    ).orderBy("region", "year")


def seasonality_by_region(t: SalesTables) -> DataFrame:
    """Average monthly revenue per region and calendar month, over months with sales only."""
    profile = seasonal_profile(
        _region_month_totals(t), month_from_key("year_month"), "revenue", keys=["region"],
        period_name="month", count_name="months_observed", mean_name="avg_monthly_revenue",
    )
    return profile.select(
        "region", "month", month_name("month").alias("month_name"), "months_observed", "avg_monthly_revenue"
    ).orderBy("region", "month")


def customer_sales_summary(t: SalesTables) -> DataFrame:
    """Per buying customer: country, invoices, units, revenue, first and last purchase time."""
    return customer_sales(t).select(
        "customer_id", "country", "n_invoices", "units_sold", money("revenue").alias("revenue"),
        "first_purchase", "last_purchase",
    ).orderBy("customer_id")


__all__ = [
    "best_track_per_country", "country_cumulative_revenue", "country_kpis",
    "country_month_over_month_growth", "country_revenue_share", "customer_sales_summary",
    "monthly_sales_by_country", "monthly_sales_by_region", "region_year_over_year_growth",
    "revenue_by_country_and_genre", "revenue_by_region", "seasonality_by_region",
    "top_genres_in_top_countries", "top_genres_per_country",
]
