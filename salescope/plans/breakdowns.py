"""Revenue broken down over all levels of a hierarchy or cube, and where its level shifted."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import year_of
from salescope.functions.money import line_revenue, money
from salescope.operators.cumulative import stored
from salescope.operators.quality import tasks_for
from salescope.plans.shared import country_line_sales, customer_sales, invoice_countries, join_lines, track_genres
from salescope.sources.tables import SalesTables


def reporting_chains(employees: DataFrame) -> DataFrame:
    """Every pair of an employee (``employee_id``) and someone ``above`` them, themselves included.

    Follows ``reports_to`` over any number of levels, twice as far in each round. A chain ends at a null or
    unknown manager; one that runs in a circle gives each pair once.
    """
    ids = employees.select(F.col("employee_id").alias("above"))
    direct = employees.select("employee_id", F.col("reports_to").alias("above")).join(ids, "above").select("employee_id", "above")
    pairs = stored(direct.union(employees.select("employee_id", "employee_id")).distinct())
    while True:
        further = pairs.join(pairs.toDF("above", "higher"), "above").select("employee_id", F.col("higher").alias("above"))
        further = stored(further.distinct())
        if further.count() == pairs.count():
            return pairs
        pairs = further


def revenue_by_manager(t: SalesTables) -> DataFrame:
    """Customers and revenue that each employee answers for, through everyone below them.

    A customer belongs to one support employee, so counts and sums per support employee add up over a
    reporting chain. Employees without sales have a row as well.
    """
    direct = customer_sales(t, ("support_rep_id",)).groupBy(F.col("support_rep_id").alias("employee_id")).agg(
        F.count("*").alias("n_customers"), F.sum("revenue").alias("revenue")
    )
    rolled_up = direct.join(reporting_chains(t.employee), "employee_id").groupBy(F.col("above").alias("employee_id")).agg(
        F.sum("n_customers").alias("n_customers"), F.sum("revenue").alias("revenue")
    )
    staff = t.employee.select("employee_id", "first_name", "last_name", "title")
    return staff.join(rolled_up, "employee_id", "left").select(
        *staff.columns, F.coalesce("n_customers", F.lit(0)).alias("n_customers"), money("revenue").alias("revenue")
    ).orderBy("employee_id")


def sales_cube(t: SalesTables) -> DataFrame:
    """Customers, units and revenue by country, genre and year, with the subtotals of all eight levels.

    ``all_countries``, ``all_genres`` and ``all_years`` tell a subtotal from a group whose value is null.
    Lines are summed per customer, country, genre and year. Of these rows the first of each customer, and of each
    genre and year of a customer, is marked, so distinct customers are sums of marks: rows need not be
    repeated for each level. A customer has one country.
    """
    lines = t.invoice_line.select("invoice_id", "track_id", "quantity", line_revenue().alias("revenue"))
    located = join_lines(t, lines, invoice_countries(t), "invoice_id").withColumn("year", year_of("invoice_date").cast("bigint"))
    named = join_lines(t, located.select("track_id", "customer_id", "country", "year", "quantity", "revenue"),
                       track_genres(t).select("track_id", "genre"), "track_id", "left")
    split = ["country", "genre", "year"]
    per_customer = named.groupBy("customer_id", *split).agg(F.sum("quantity").alias("units_sold"), F.sum("revenue").alias("revenue"))

    def first(of: list[str], order: list[str]) -> Column:
        return (F.row_number().over(Window.partitionBy("customer_id", *of).orderBy(*order)) == 1).cast("bigint")

    marked = per_customer.repartition(tasks_for(t.invoice_line.count()), "customer_id").select(
        *split, "units_sold", "revenue", F.lit(1).cast("bigint").alias("each"), first([], ["genre", "year"]).alias("customer"),
        first(["genre"], ["year"]).alias("of_genre"), first(["year"], ["genre"]).alias("of_year"),
    )
    sums = [F.sum(c).alias(c) for c in ("units_sold", "revenue", "each", "customer", "of_genre", "of_year")]
    whole = [F.grouping(c).cast("boolean").alias(name) for c, name in zip(split, ("all_countries", "all_genres", "all_years"))]
    buyers = F.when(F.expr("all_genres AND all_years"), F.col("customer")).when(F.col("all_genres"), F.col("of_year"))
    return marked.groupBy(*split).agg(*sums).cube(*split).agg(*whole, *sums).select(
        "all_countries", "all_genres", "all_years", *split,
        buyers.when(F.col("all_years"), F.col("of_genre")).otherwise(F.col("each")).alias("n_customers"), "units_sold", money("revenue").alias("revenue"),
    )


def cheapest_cuts(values: Sequence[Fraction], weight: float = 3) -> tuple[int, ...]:
    """Where to cut a series into level runs: the first place of every run but the first.

    A cutting costs the squared deviations from each run's mean, plus ``weight`` x ln(n) x v per cut, where v
    is half the mean squared difference between neighbours. Of equally cheap cuttings, the one with
    fewer cuts wins, then the one whose first differing cut is earlier. Fractions keep ties exact.
    """
    n = len(values)
    steps = sum((b - a) ** 2 for a, b in zip(values, values[1:]))
    per_cut = Fraction(weight * math.log(n)) * steps / (2 * (n - 1)) if n > 1 else Fraction(0)
    total, squares = [Fraction(0)], [Fraction(0)]
    for value in values:
        total.append(total[-1] + value)
        squares.append(squares[-1] + value * value)

    def spread(start: int, end: int) -> Fraction:
        return squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)

    best: list[tuple[Fraction, int, tuple[int, ...]]] = [(Fraction(0), 0, ())]
    for end in range(1, n + 1):
        one_run = (spread(0, end), 0, ())
        cut = ((best[i][0] + per_cut + spread(i, end), best[i][1] + 1, (*best[i][2], i)) for i in range(1, end))
        best.append(min(chain([one_run], cut)))
    return best[n][2]


def _level_shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("year_month")
    values = [Fraction(v) for v in series["revenue"]]
    cuts = cheapest_cuts(values)
    bounds = [0, *cuts, len(values)]
    levels = [float(sum(values[a:b]) / (b - a)) for a, b in zip(bounds, bounds[1:])]
    return pd.DataFrame({
        "country": series["country"].iloc[0], "year_month": series["year_month"].iloc[list(cuts)].to_numpy(),
        "level_before": levels[:-1], "level_after": levels[1:],
    })


def revenue_change_points(t: SalesTables) -> DataFrame:
    """Months in which a country's monthly revenue shifted to another level, with the levels around it.

    Months without revenue are left out of a series. The calendar bounds its length.
    """
    monthly = country_line_sales(t, ["year_month"]).where("revenue IS NOT NULL").select("country", "year_month", "revenue")
    schema = "country string, year_month string, level_before double, level_after double"
    return monthly.groupBy("country").applyInPandas(_level_shifts, schema)
