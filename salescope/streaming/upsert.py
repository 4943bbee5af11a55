"""Keep a stored monthly-sales table current by merging numbered batches of invoices and lines.

Batches may split the rows in any way and arrive in any order; a line may come before its
invoice. After every merge the stored table equals monthly sales over everything delivered so
far, where a line counts once both it and its invoice have arrived.

Two Parquet tables lie under one folder, both divided by ranges of invoice ids:

* ``deliveries``  what each batch brought per invoice: its month, and the totals of its lines;
* ``monthly``     monthly sales of the invoices of each range.

A merge overwrites its own batch in the first table, then recomputes the ranges it touched in the
second. Its cost follows the batch and those ranges, not the whole history. Merging a batch again,
also after a merge that was stopped half-way, writes the same rows to the same places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.calendar import year_month
from salescope.functions.money import money
from salescope.plans.shared import lines_by

REVENUE = T.DecimalType(38, 2)
DELIVERIES = "invoice_id bigint, year_month string, units_sold bigint, revenue decimal(38,2), id_range bigint, batch bigint"
MONTHLY = "year_month string, n_invoices bigint, units_sold bigint, revenue decimal(38,2), id_range bigint"


class MonthlySalesStore:
    """The stored monthly sales under ``path``; ``ids_per_range`` must stay the same for one store."""

    def __init__(self, spark: SparkSession, path: str, ids_per_range: int = 1_000_000):
        self.spark = spark
        self.deliveries = f"{path.rstrip('/')}/deliveries"
        self.monthly = f"{path.rstrip('/')}/monthly"
        self.ids_per_range = ids_per_range

    def _replace(self, rows: DataFrame, table: str, *parts: str) -> None:
        """Write ``rows``, replacing the stored partitions that they belong to and no others."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(table)

    def merge(self, batch: int, invoices: DataFrame, lines: DataFrame) -> None:
        """Merge one numbered batch."""
        months = invoices.select("invoice_id", year_month("invoice_date").alias("year_month"))
        totals = lines_by(lines, ["invoice_id"]).withColumn("revenue", F.col("revenue").cast(REVENUE))
        delivered = months.unionByName(totals, allowMissingColumns=True).withColumns({
            "id_range": F.floor(F.col("invoice_id") / self.ids_per_range), "batch": F.lit(batch).cast("bigint"),
        })
        self._replace(delivered, self.deliveries, "id_range", "batch")

        stored = self.spark.read.schema(DELIVERIES).parquet(self.deliveries)
        # At most one row per range of invoice ids that the batch touches.
        touched = [r["id_range"] for r in stored.where(F.col("batch") == batch).select("id_range").distinct().collect()]
        per_invoice = stored.where(F.col("id_range").isin(touched)).groupBy("id_range", "invoice_id").agg(
            F.max("year_month").alias("year_month"), F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue")
        )
        counted = per_invoice.where("year_month IS NOT NULL AND units_sold IS NOT NULL")
        monthly = counted.groupBy("id_range", "year_month").agg(
            F.count(F.lit(1)).alias("n_invoices"), F.sum("units_sold").alias("units_sold"),
            F.sum("revenue").cast(REVENUE).alias("revenue"),
        )
        self._replace(monthly, self.monthly, "id_range")

    def monthly_sales(self) -> DataFrame:
        """The stored table as a report: year_month, n_invoices, units_sold, revenue."""
        return self.spark.read.schema(MONTHLY).parquet(self.monthly).groupBy("year_month").agg(
            F.sum("n_invoices").alias("n_invoices"), F.sum("units_sold").alias("units_sold"),
            money(F.sum("revenue")).alias("revenue"),
        ).orderBy("year_month")
