"""Window operators over time series: previous value, running totals and moving averages.

Each works on rows, not calendar periods: a series has one row per period with data, and
"previous" after a gap is the last period that had data. ``keys`` splits the data into
independent series (per country, per genre, ...); with no keys the whole input is one series,
which is only used for inputs bounded by the calendar (months or years), never by data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.money import growth_percent, money, rounded_ratio


def _window(keys: Sequence[str], order: Sequence[str | Column]):
    w = Window.partitionBy(*keys) if keys else Window
    return w.orderBy(*order)


def with_previous(df: DataFrame, value: str, order: Sequence[str | Column], keys: Sequence[str] = (),
                  out: str = "previous") -> DataFrame:
    """Add the previous row's ``value`` within each series (null on a series' first row)."""
    return df.withColumn(out, F.lag(value).over(_window(keys, order)))


def with_growth(df: DataFrame, value: str, order: Sequence[str | Column], keys: Sequence[str] = (),
                previous: str | None = None, change: str | None = None, growth: str = "growth_percent") -> DataFrame:
    """Add previous value, change and percent growth of ``value`` along each series.

    The change is exact money; the percent is ``100 * change / previous`` rounded, and null when
    the previous value is null or zero.
    """
    prev_col = previous or "_previous"
    out = with_previous(df, value, order, keys, prev_col)
    if change:
        out = out.withColumn(change, F.col(value) - F.col(prev_col))
    out = out.withColumn(growth, growth_percent(F.col(value), F.col(prev_col)))
    return out if previous else out.drop(prev_col)


def with_running_total(df: DataFrame, value: str, order: Sequence[str | Column], keys: Sequence[str] = (),
                       out: str = "running_total") -> DataFrame:
    """Add the sum of ``value`` over this and all earlier rows of the series."""
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def with_moving_average(df: DataFrame, value: str, order: Sequence[str | Column], periods: int,
                        keys: Sequence[str] = (), out: str = "moving_average") -> DataFrame:
    """Add the mean of ``value`` over this row and up to ``periods - 1`` preceding rows, rounded.

    The first rows of a series average the rows that exist. The mean is the exact sum divided by
    the number of non-null values, rounded half away from zero to 2 places.
    """
    w = _window(keys, order).rowsBetween(-(periods - 1), Window.currentRow)
    return df.withColumn(out, rounded_ratio(F.sum(value).over(w), F.count(value).over(w)))


def seasonal_profile(df: DataFrame, period: Column, value: str, keys: Sequence[str] = (),
                     period_name: str = "period", count_name: str = "observed",
                     mean_name: str = "mean") -> DataFrame:
    """Mean of ``value`` per (keys, period) over the rows that exist, e.g. per calendar month
    across years. Periods without rows are not averaged in as zero. The mean is the exact sum
    divided by the number of rows, rounded half away from zero to 2 places."""
    return (
        df.groupBy(*keys, period.alias(period_name))
        .agg(F.count(F.lit(1)).alias(count_name), F.sum(value).alias("_sum"))
        .withColumn(mean_name, rounded_ratio("_sum", count_name))
        .drop("_sum")
    )


def money_columns(df: DataFrame, *names: str) -> DataFrame:
    """Round the named exact money columns to 2 places and publish them as doubles."""
    return df.withColumns({n: money(n) for n in names})
