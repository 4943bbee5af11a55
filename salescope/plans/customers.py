"""Customer analytics: first-purchase cohorts, RFM segmentation and sales per support employee.

All three start from one row per invoice with lines and stage their aggregation per customer
(and month), so the reseller that holds a large share of invoices never reaches a join as more
than one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.calendar import month_from_key, year_from_key, year_month
from salescope.functions.money import money, percent, rounded_ratio
from salescope.operators.cumulative import stored, with_global_running_sum
from salescope.operators.joins import join_splitting_hot_keys
from salescope.operators.series import with_growth
from salescope.plans.shared import customer_sales, hot_table_keys, invoice_sales
from salescope.sources.tables import SalesTables


def _month_index(key: str) -> Column:
    return year_from_key(key) * 12 + month_from_key(key)


def cohort_retention(t: SalesTables) -> DataFrame:
    """Share of each first-purchase-month cohort that buys in each later month.

    A customer's cohort is the first month with an invoice that has lines (customer must exist).
    months_since_first counts calendar months from the cohort month; active_customers is the number
    of cohort members buying in that month, cohort_size the number buying in the cohort month
    (all of them), retention_percent their ratio, rounded. Months with no active member have no row.
    """
    existing = t.store_customer.select("customer_id")
    activity = (
        invoice_sales(t).select("customer_id", "year_month").distinct()
        .join(existing, "customer_id", "left_semi")
    )
    cohorts = activity.groupBy("customer_id").agg(F.min("year_month").alias("cohort_month"))
    offsets = activity.join(cohorts, "customer_id").select(
        "cohort_month",
        (_month_index("year_month") - _month_index("cohort_month")).alias("months_since_first"),
    )
    per_offset = offsets.groupBy("cohort_month", "months_since_first").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = per_offset.where(F.col("months_since_first") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return (
        per_offset.join(sizes, "cohort_month")
        .select(
            "cohort_month", "months_since_first", "active_customers", "cohort_size",
            percent("active_customers", "cohort_size").alias("retention_percent"),
        )
        .orderBy("cohort_month", "months_since_first")
    )


def support_rep_monthly_sales(t: SalesTables) -> DataFrame:
    """Customers, invoices and revenue per sales-support employee and month, with growth on the
    employee's previous month with sales. Customers with a null or unknown rep drop out."""
    per_customer_month = invoice_sales(t).groupBy("customer_id", "year_month").agg(
        F.count(F.lit(1)).alias("n_invoices"), F.sum("revenue").alias("revenue")
    )
    reps = t.store_customer.select("customer_id", "support_rep_id")
    employees = t.employee.select(
        F.col("employee_id").alias("support_rep_id"), "employee_id", "first_name", "last_name"
    )
    per_rep = (
        per_customer_month.join(reps, "customer_id")
        .join(employees, "support_rep_id")
        .groupBy("employee_id", "first_name", "last_name", "year_month")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("n_invoices").alias("n_invoices"),
            F.sum("revenue").alias("revenue"),
        )
    )
    grown = with_growth(per_rep, "revenue", ["year_month"], keys=["employee_id"], growth="mom_growth_percent")
    return grown.select(
        "employee_id", "first_name", "last_name", "year_month", "n_customers", "n_invoices",
        money("revenue").alias("revenue"), "mom_growth_percent",
    ).orderBy("employee_id", "year_month")


def customer_lifetime_value(t: SalesTables) -> DataFrame:
    """Revenue per customer in the first 12 months after the first purchase, per monthly cohort.

    A customer's first purchase is their earliest invoice with lines; invoices dated before the same
    time one year later count. A cohort is ``complete`` once the store's latest invoice is no earlier
    than the end of every member's first year; incomplete ones stay, unadjusted.
    """
    # One row per invoice with lines: stored, as both the first purchases and the sums need it.
    sales = stored(invoice_sales(t).select("customer_id", "invoice_date", "revenue"))
    firsts = sales.groupBy("customer_id").agg(F.min("invoice_date").alias("first")).join(
        t.store_customer.select("customer_id"), "customer_id"
    ).withColumn("end", F.col("first") + F.expr("INTERVAL '1' YEAR"))
    bought = join_splitting_hot_keys(sales, firsts, "customer_id", hot=hot_table_keys(t, "invoice", "customer_id"))
    per_customer = bought.groupBy("customer_id", "first", "end").agg(
        F.sum(F.when(F.col("invoice_date") < F.col("end"), F.col("revenue"))).alias("revenue")
    )
    cohorts = per_customer.groupBy(year_month("first").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("revenue").alias("revenue"), F.max("end").alias("end")
    )
    latest = t.invoice.agg(F.max("invoice_date").alias("latest"))
    return cohorts.crossJoin(F.broadcast(latest)).select(
        "cohort_month", "n_customers", money("revenue").alias("revenue_12m"),
        rounded_ratio("revenue", "n_customers").alias("revenue_per_customer"),
        (F.col("end") <= F.col("latest")).alias("complete"),
    ).orderBy("cohort_month")


def _ntile(position: str, total: str, k: int) -> Column:
    """The tile (1..k) of a 1-based ``position`` among ``total`` rows, as SQL ``NTILE(k)`` assigns
    it: tiles differ in size by at most one row and the larger tiles come first."""
    p, n = F.col(position), F.col(total)
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return (
        F.when(p <= big, F.floor((p - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor(F.try_divide(p - big - 1, q)) + 1)
        .cast("bigint")
    )


def _score(df: DataFrame, order: list[Column], name: str, k: int) -> DataFrame:
    """Add the ``k``-tile of each row in ``order`` (ending on customer_id) over all rows.

    The position of a row is its running count in that order, computed without moving all rows
    to one task (see ``with_global_running_sum``).
    """
    positioned = with_global_running_sum(
        df.withColumn("_one", F.lit(1).cast("bigint")), order, "_one", running="_pos", total="_n"
    )
    return positioned.withColumn(name, _ntile("_pos", "_n", k)).drop("_one", "_pos", "_n")


def customer_rfm_scores(t: SalesTables, k: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores (1..k, k best) per buying customer.

    recency_days is the number of days from the customer's last purchase to the last purchase of
    any customer; frequency the number of invoices with lines; monetary the revenue (rounded).
    Each score is the customer's k-tile in ascending order of goodness (older last purchase,
    fewer invoices, less revenue first; ties broken by customer id), as ``NTILE(k)`` assigns it.
    """
    customers = customer_sales(t, ()).select("customer_id", "n_invoices", "revenue", "last_purchase")
    base = customers.withColumn("_last_day", F.to_date("last_purchase"))
    scored = _score(base, [F.asc("_last_day"), F.asc("customer_id")], "r_score", k)
    scored = _score(scored, [F.asc("n_invoices"), F.asc("customer_id")], "f_score", k)
    scored = _score(scored, [F.asc_nulls_first("revenue"), F.asc("customer_id")], "m_score", k)
    # The scored rows are stored by now, so finding the latest day reads no lines again.
    latest = scored.agg(F.max("_last_day").alias("_latest"))
    scored = scored.crossJoin(F.broadcast(latest)).withColumn(
        "recency_days", F.datediff("_latest", "_last_day").cast("bigint")
    )
    return scored.select(
        "customer_id", "recency_days", F.col("n_invoices").alias("frequency"),
        money("revenue").alias("monetary"), "r_score", "f_score", "m_score",
        F.concat_ws("", "r_score", "f_score", "m_score").alias("rfm_segment"),
    )
