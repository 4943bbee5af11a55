"""Calendar helpers: month keys, years and English month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(ts: Column | str = "invoice_date") -> Column:
    """The calendar month of a timestamp as 'yyyy-MM' text."""
    return F.date_format(ts, "yyyy-MM")


def year_of(ts: Column | str = "invoice_date") -> Column:
    """The calendar year of a timestamp as a bigint."""
    return F.year(ts).cast("bigint")


def year_from_key(key: Column | str = "year_month") -> Column:
    """The year of a 'yyyy-MM' key as a bigint."""
    return F.substring(key, 1, 4).cast("bigint")


def month_from_key(key: Column | str = "year_month") -> Column:
    """The month number of a 'yyyy-MM' key as a bigint."""
    return F.substring(key, 6, 2).cast("bigint")


def month_name(month: Column | str) -> Column:
    """The full English name of a month number 1-12 ('January' ... 'December')."""
    m = F.col(month) if isinstance(month, str) else month
    return F.date_format(F.make_date(F.lit(2000), m.cast("int"), F.lit(1)), "MMMM")
