"""Sales per day, kept current from a stream of invoice lines that holds late lines and reloaded copies.

A copy of a line can arrive years after the line, and must not count again. A stream that remembered all
line ids would grow for ever, so the stream itself keeps no state. Each micro-batch is filed in a table of
lines by month of sale, where a line and its copies always meet, and the months it touched are summed anew:

* ``lines``   the lines that each micro-batch brought, by month and batch;
* ``daily``   sales per day, by month.

Running a micro-batch again, as Spark does after a stop, writes the same rows to the same places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.calendar import year_month
from salescope.functions.money import line_revenue, money
from salescope.operators.quality import sums_without_copies, tasks_for

LINES = "invoice_line_id bigint, invoice_id bigint, sale_date date, quantity int, revenue decimal(38,2), sale_month string, batch bigint"
DAILY = "sale_date date, n_invoices bigint, units_sold bigint, revenue decimal(38,2), sale_month string"


class DailySalesStore:
    """The stored lines and daily sales under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.lines = f"{path.rstrip('/')}/lines"
        self.daily = f"{path.rstrip('/')}/daily"
        for table, schema in ((self.lines, LINES), (self.daily, DAILY)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(table)

    def _replace(self, rows: DataFrame, table: str, *parts: str) -> None:
        """Write ``rows``, replacing the stored partitions that they belong to and no others."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(table)

    def merge(self, batch: int, lines: DataFrame, invoices: DataFrame) -> None:
        """File the lines of one numbered batch whose invoice exists, and sum up the months they belong to."""
        dates = invoices.select("invoice_id", F.to_date("invoice_date").alias("sale_date"), year_month("invoice_date").alias("sale_month"))
        filed = lines.withColumn("revenue", line_revenue().cast("decimal(38,2)")).join(dates, "invoice_id").select(
            "invoice_line_id", "invoice_id", "sale_date", "quantity", "revenue", "sale_month", F.lit(batch).cast("bigint").alias("batch")
        )
        self._replace(filed.repartitionByRange("sale_month", "invoice_line_id"), self.lines, "sale_month", "batch")

        stored = self.spark.read.schema(LINES).parquet(self.lines)
        # At most one row per month of the calendar.
        months = [r["sale_month"] for r in stored.where(F.col("batch") == batch).select("sale_month").distinct().collect()]
        touched = stored.where(F.col("sale_month").isin(months)).drop("batch").withColumnRenamed("quantity", "units_sold")
        per_invoice = sums_without_copies(
            touched, ["sale_month", "sale_date", "invoice_id"], "invoice_line_id", ["units_sold", "revenue"], tasks_for(touched.count())
        )
        daily = per_invoice.groupBy("sale_month", "sale_date").agg(
            F.count("*").alias("n_invoices"), F.sum("units_sold").alias("units_sold"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
        )
        self._replace(daily.repartition("sale_month"), self.daily, "sale_month")

    def follow(self, lines: DataFrame, invoices: DataFrame, checkpoint: str) -> None:
        """Merge everything that the stream ``lines`` holds and hasn't brought yet; progress is kept in ``checkpoint``."""
        writer = lines.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
        writer.foreachBatch(lambda rows, batch: self.merge(batch, rows, invoices)).start().awaitTermination()

    def daily_sales(self) -> DataFrame:
        """One row per day with sales: sale_date, n_invoices, units_sold, revenue."""
        return self.spark.read.schema(DAILY).parquet(self.daily).select(
            "sale_date", "n_invoices", "units_sold", money("revenue").alias("revenue")
        ).orderBy("sale_date")
