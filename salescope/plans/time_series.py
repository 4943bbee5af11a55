"""Monthly and yearly trends: growth, running totals, moving averages, seasonality, best and
worst months, and per-genre series.

The monthly series has one row per calendar month with sales; gaps (such as an outage month)
are never filled in, so "previous" means the previous month that had sales. Whole-series windows
here run over months or years, whose number is bounded by the calendar, not by the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import month_from_key, month_name, year_from_key
from salescope.functions.money import money, percent
from salescope.operators.ranking import top_n_per_group
from salescope.operators.series import seasonal_profile, with_growth, with_moving_average, with_running_total
from salescope.plans.shared import dated_lines, track_genres
from salescope.plans.views import month_totals
from salescope.sources.tables import SalesTables


def month_over_month_growth(t: SalesTables) -> DataFrame:
    """Revenue change and growth percent from each month with sales to the next."""
    grown = with_growth(
        month_totals(t), "revenue", ["year_month"], previous="previous_month_revenue",
        change="change_amount", growth="mom_growth_percent",
    )
    return grown.select(
        "year_month", money("revenue").alias("revenue"),
        money("previous_month_revenue").alias("previous_month_revenue"),
        money("change_amount").alias("change_amount"), "mom_growth_percent",
    ).orderBy("year_month")


def _year_totals(t: SalesTables) -> DataFrame:
    return month_totals(t).groupBy(year_from_key("year_month").alias("year")).agg(
        F.sum("revenue").alias("revenue"), F.sum("n_invoices").alias("n_invoices")
    )


def year_over_year_growth(t: SalesTables) -> DataFrame:
    """Revenue and invoices per calendar year with growth against the previous year with sales."""
    grown = with_growth(_year_totals(t), "revenue", ["year"], growth="yoy_growth_percent")
    return grown.select(
        "year", money("revenue").alias("revenue"), "n_invoices", "yoy_growth_percent"
    ).orderBy("year")


def cumulative_revenue(t: SalesTables) -> DataFrame:
    """Running total of revenue over months with sales; never resets."""
    running = with_running_total(month_totals(t), "revenue", ["year_month"], out="cumulative_revenue")
    return running.select(
        "year_month", money("revenue").alias("revenue"), money("cumulative_revenue").alias("cumulative_revenue")
    ).orderBy("year_month")


def year_to_date_revenue(t: SalesTables) -> DataFrame:
    """Revenue accumulated from January to each month with sales, restarting every year."""
    months = month_totals(t).withColumn("_year", year_from_key("year_month"))
    running = with_running_total(months, "revenue", ["year_month"], keys=["_year"], out="ytd_revenue")
    return running.select(
        "year_month", money("revenue").alias("revenue"), money("ytd_revenue").alias("ytd_revenue")
    ).orderBy("year_month")


def moving_average_revenue(t: SalesTables, periods: int = 3) -> DataFrame:
    """Trailing mean of monthly revenue over this and up to ``periods - 1`` earlier rows."""
    averaged = with_moving_average(month_totals(t), "revenue", ["year_month"], periods, out="moving_avg_3m")
    return averaged.select("year_month", money("revenue").alias("revenue"), "moving_avg_3m").orderBy("year_month")


def seasonality(t: SalesTables) -> DataFrame:
    """Average revenue per calendar month across years, over the months that had sales."""
    profile = seasonal_profile(
        month_totals(t), month_from_key("year_month"), "revenue", period_name="month",
        count_name="months_observed", mean_name="avg_monthly_revenue",
    )
    return profile.select(
        "month", month_name("month").alias("month_name"), "months_observed", "avg_monthly_revenue"
    ).orderBy("month")


def best_and_worst_months(t: SalesTables) -> DataFrame:
    """Each year's highest- and lowest-revenue months; the earliest month wins ties both ways.

    A year with a single month (or all months equal) lists the same month twice.
    """
    months = month_totals(t).withColumn("year", year_from_key("year_month"))
    best = top_n_per_group(
        months, ["year"], [F.desc_nulls_last("revenue"), F.asc("year_month")], 1, "_rank"
    ).withColumn("label", F.lit("best month"))
    worst = top_n_per_group(
        months, ["year"], [F.asc_nulls_last("revenue"), F.asc("year_month")], 1, "_rank"
    ).withColumn("label", F.lit("worst month"))
    return (
        best.unionByName(worst)
        .select("year", "year_month", money("revenue").alias("revenue"), "label")
        .orderBy("year", F.desc("revenue"), "label")
    )


def _genre_month_totals(t: SalesTables) -> DataFrame:
    """Exact revenue per (genre name, year_month) over lines with an existing invoice, track and
    genre. Dated lines are combined per (month, track) before the track join, so the hit track
    reaches it as one row per month."""
    per_month_track = dated_lines(t).groupBy("year_month", "track_id").agg(F.sum("revenue").alias("revenue"))
    return (
        per_month_track.join(track_genres(t), "track_id")
        .groupBy("genre", "year_month")
        .agg(F.sum("revenue").alias("revenue"))
    )


def genre_moving_average_revenue(t: SalesTables, periods: int = 3) -> DataFrame:
    """Three-month trailing average of revenue within each genre's own monthly series."""
    averaged = with_moving_average(
        _genre_month_totals(t), "revenue", ["year_month"], periods, keys=["genre"], out="moving_avg_3m"
    )
    return averaged.select(
        "genre", "year_month", money("revenue").alias("revenue"), "moving_avg_3m"
    ).orderBy("genre", "year_month")


def genre_share_by_year(t: SalesTables) -> DataFrame:
    """Each genre's share of the year's line revenue.

    The denominator is the revenue of all the year's lines with an invoice, including lines whose
    track or genre is missing. One pass: (year, track) totals get their genre (null when
    missing), are summed per (year, genre), and the year total is a window over those rows, whose
    number is bounded by years times genres.
    """
    per_year_track = dated_lines(t).groupBy("year", "track_id").agg(F.sum("revenue").alias("revenue"))
    per_genre = (
        per_year_track.join(track_genres(t), "track_id", "left")
        .groupBy("year", "genre_id", "genre")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("_year_total", F.sum("revenue").over(Window.partitionBy("year")))
    )
    return (
        per_genre.where(F.col("genre_id").isNotNull())
        .select(
            "year", "genre", money("revenue").alias("revenue"),
            percent("revenue", "_year_total").alias("share_percent"),
        )
        .orderBy("year", F.desc("revenue"), "genre")
    )


def forecast_monthly_revenue(t: SalesTables, months: int = 12) -> DataFrame:
    """Expected revenue of the ``months`` months after the last one with lines.

    Fits revenue = level of the calendar month + slope x months passed, by least squares over all
    months with revenue. The slope follows from the deviations from each calendar month's own mean;
    it is 0 if no calendar month occurs in two years. A calendar month never seen gives null.
    """
    position = year_from_key("year_month") * 12 + month_from_key("year_month") - 1
    observed = month_totals(t).select(position.alias("at"), F.col("revenue").cast("double").alias("revenue"))
    seasons = observed.where("revenue IS NOT NULL").groupBy((F.col("at") % 12).alias("season")).agg(
        F.avg("at").alias("mean_at"), F.avg("revenue").alias("mean"),
        (F.covar_pop("at", "revenue") * F.count("*")).alias("joint"), (F.var_pop("at") * F.count("*")).alias("spread"),
    )
    slope = seasons.agg(F.coalesce(F.try_divide(F.sum("joint"), F.sum("spread")), F.lit(0.0)).alias("slope"))
    last = observed.agg(F.max("at").alias("last")).where("last IS NOT NULL")
    future = last.select(F.explode(F.sequence(F.col("last") + 1, F.col("last") + months)).alias("at"))
    value = F.col("mean") + F.col("slope") * (F.col("at") - F.col("mean_at"))
    year, month = F.floor(F.col("at") / 12), F.col("at") % 12 + 1
    return (
        future.withColumn("season", F.col("at") % 12).join(seasons, "season", "left").crossJoin(slope)
        .select(F.format_string("%04d-%02d", year, month).alias("year_month"), value.alias("forecast_revenue"))
        .orderBy("year_month")
    )
