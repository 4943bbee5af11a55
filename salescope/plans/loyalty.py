"""How long customers keep buying: survival, buying streaks and the chance of another purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.money import money
from salescope.plans.shared import customer_sales, invoice_sales
from salescope.sources.tables import SalesTables


def _months_later(when: str, months: Column | int) -> Column:
    """The same day and time so many months later, or that month's last day if it is shorter."""
    return F.col(when) + F.make_ym_interval(F.lit(0), months if isinstance(months, Column) else F.lit(months))


def _month_number(when: str) -> Column:
    return F.year(when) * 12 + F.month(when)


def customer_survival(t: SalesTables) -> DataFrame:
    """Share of customers still buying n months after their first purchase (Kaplan-Meier estimate).

    A customer's duration is the number of whole months from the first to the last purchase. Customers
    without a purchase in the 12 months before the store's latest invoice are lost; the others are still
    buying as far as anyone knows, and count only up to their duration. Every month up to the longest
    duration has a row.
    """
    latest = F.broadcast(t.invoice.agg(F.max("invoice_date").alias("latest")))
    span = customer_sales(t, ()).select("first_purchase", "last_purchase", (_month_number("last_purchase") - _month_number("first_purchase")).alias("months"))
    ended = span.crossJoin(latest).select(
        (F.col("months") - (_months_later("first_purchase", F.col("months")) > F.col("last_purchase")).cast("int")).alias("n_months"),
        (_months_later("last_purchase", 12) < F.col("latest")).cast("int").alias("lost"),
    )
    # From here on there is one row per month of duration.
    per_month = ended.groupBy("n_months").agg(F.count("*").alias("ended"), F.sum("lost").alias("n_lost"))
    every = per_month.agg(F.explode(F.sequence(F.lit(0), F.max("n_months"))).alias("n_months"))
    filled = every.join(per_month, "n_months", "left").fillna(0, ["ended", "n_lost"])
    at_risk = filled.withColumn("n_at_risk", F.sum("ended").over(Window.orderBy(F.desc("n_months"))))
    kept = F.lit(1.0) - F.col("n_lost") / F.col("n_at_risk")
    return at_risk.select(
        F.col("n_months").cast("bigint"), "n_at_risk", "n_lost", F.product(kept).over(Window.orderBy("n_months")).alias("survival"),
    ).orderBy("n_months")


def buying_streaks(t: SalesTables, gap_days: int = 90) -> DataFrame:
    """Periods in which a customer bought again within ``gap_days`` each time, with what they spent.

    Invoices are summed per customer and day first: those of one day are always in one streak, and the
    calendar then bounds the rows of a customer, however much they buy.
    """
    days = invoice_sales(t).groupBy("customer_id", F.to_date("invoice_date").alias("day")).agg(
        F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"),
        F.count("*").alias("n_invoices"), F.sum("revenue").alias("revenue"),
    ).join(t.store_customer.select("customer_id"), "customer_id", "left_semi")
    in_order = Window.partitionBy("customer_id").orderBy("day")
    pause = F.col("first") > F.lag("last").over(in_order) + F.make_dt_interval(F.lit(gap_days))
    numbered = days.withColumn("pause", F.coalesce(pause, F.lit(False)).cast("int")).withColumn("streak", F.sum("pause").over(in_order))
    return numbered.groupBy("customer_id", "streak").agg(
        F.min("first").alias("streak_start"), F.max("last").alias("streak_end"),
        F.sum("n_invoices").alias("n_invoices"), money(F.sum("revenue")).alias("revenue"),
    ).drop("streak")


def predict_repeat_buyers(t: SalesTables, days: int = 90, lookback: int = 8) -> DataFrame:
    """Each buyer's chance of another purchase within ``days`` after the store's latest invoice.

    Time is cut into periods of ``days``, counted back from that invoice. What matters of a customer is how
    many periods ago they last bought, and how often in the last ``lookback`` periods, in classes that grow by
    half. The chance is the share of customers with the same two figures who bought in the period that
    followed, over about the last year. The same season a year ago counts three times, as sales are seasonal.
    Few such customers are outvoted by the share among all.

    A customer is reduced to a purchase count per period before anything else, and the learned table has at
    most some hundred rows. A store younger than two periods has nothing to learn from and gives 0.5.
    """
    n_lessons = max(round(365 / days), 1)
    latest = F.broadcast(t.invoice.agg(F.max("invoice_date").alias("latest")))
    age = F.extract(F.lit("DAY"), F.col("latest") - F.col("invoice_date")) / days
    with_lines = t.invoice.join(t.invoice_line.select("invoice_id").distinct(), "invoice_id", "left_semi")
    bought = with_lines.crossJoin(latest).select("customer_id", F.least(F.floor(age), F.lit(n_lessons + lookback)).cast("int").alias("period"))
    counts = bought.groupBy("customer_id", "period").agg(F.count("*").alias("n"))
    periods = counts.groupBy("customer_id").agg(F.collect_list(F.struct("period", "n")).alias("periods"))
    periods = periods.join(t.store_customer.select("customer_id"), "customer_id", "left_semi")

    # What was known of each customer so many periods ago; 0 is now.
    known = periods.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(n_lessons))))
    known = known.withColumn("earlier", F.filter("periods", lambda p: p["period"] >= F.col("ago"))).where(F.size("earlier") > 0)
    late = F.filter("earlier", lambda p: p["period"] < F.col("ago") + lookback)
    often = F.aggregate(late, F.lit(0).cast("bigint"), lambda total, p: total + p["n"])
    known = known.select(
        "customer_id", "ago",
        F.least(F.array_min("earlier.period") - F.col("ago"), F.lit(lookback)).alias("silent"),
        F.least(F.floor(2 * F.log2(F.greatest(often, F.lit(0.5)))), F.lit(14)).alias("often"),
        F.array_contains("periods.period", F.col("ago") - 1).cast("int").alias("again"),
    )
    weight = F.when(F.col("ago") == n_lessons, 3).otherwise(1)
    lessons = known.where("ago > 0").groupBy("silent", "often").agg(F.sum(weight).alias("n"), F.sum(F.col("again") * weight).alias("again"))
    overall = lessons.agg(((F.coalesce(F.sum("again"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("overall"))
    now = known.where("ago = 0").drop("again").join(F.broadcast(lessons), ["silent", "often"], "left").crossJoin(F.broadcast(overall))
    seen = F.coalesce("n", F.lit(0))
    return now.select("customer_id", ((F.coalesce("again", F.lit(0)) + F.col("overall")) / (seen + 1)).alias("probability"))
