"""Shared views maintained continuously from invoice lines read as a stream.

Invoice lines arrive as files in a folder (read in arrival order); invoices, customers and the
catalogue are read as tables and joined to each micro-batch (stream-static joins).

Distinct counts use Spark's own state store: the stream is unioned with a copy of itself in
which ``dropDuplicates`` keeps the first line of each invoice (and of each customer), tagged
with a 1. One streaming aggregation then sums quantities, revenue and those tags, so every
invoice and customer is counted once, however many lines and batches it spans. State lives in
the query's checkpoint, so a restarted query resumes where it stopped without losing or
double counting a line.

Each micro-batch overwrites one Parquet folder with the whole result, which has one row per month,
country or track. A batch that Spark runs again after a failure writes the same rows again, so the
table is right after every restart.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope.functions.calendar import year_month
from salescope.functions.money import line_revenue
from salescope.sources.tables import TABLE_SCHEMAS, SalesTables

REVENUE = T.DecimalType(38, 2)


def read_line_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice-line files under ``source`` as a stream with the declared line schema."""
    reader = spark.readStream.format("parquet").schema(TABLE_SCHEMAS["invoice_line"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def _first_of(df: DataFrame, key: str, group: Sequence[str], tag: str, tags: Sequence[str]) -> DataFrame:
    """One row per distinct ``key`` (kept in streaming state) carrying only its group and a 1 in
    ``tag``; measures are zero or null so that summing leaves them unchanged."""
    firsts = df.select(*group, key).dropDuplicates([key])
    return firsts.select(
        *group,
        F.lit(0).cast("int").alias("quantity"),
        F.lit(None).cast(REVENUE).alias("revenue"),
        *[F.lit(1 if t == tag else 0).cast("long").alias(t) for t in tags],
    )


def _counted_aggregate(lines: DataFrame, group: Sequence[str], distinct: dict[str, str]) -> DataFrame:
    """Units, revenue and distinct counts (``{output: key column}``) per ``group`` over a stream."""
    tags = list(distinct)
    measures = lines.select(
        *group, "quantity", line_revenue().cast(REVENUE).alias("revenue"),
        *[F.lit(0).cast("long").alias(t) for t in tags],
    )
    parts = [measures] + [_first_of(lines, key, group, tag, tags) for tag, key in distinct.items()]
    unioned = reduce(DataFrame.unionByName, parts)
    return unioned.groupBy(*group).agg(
        *[F.sum(t).alias(t) for t in tags],
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
    )


def monthly_sales_updates(lines: DataFrame, t: SalesTables) -> DataFrame:
    """Streaming aggregate behind monthly sales: year_month, n_invoices, units_sold, revenue."""
    months = t.invoice.select("invoice_id", year_month("invoice_date").alias("year_month"))
    dated = lines.join(months, "invoice_id")
    return _counted_aggregate(dated, ["year_month"], {"n_invoices": "invoice_id"}).select(
        "year_month", "n_invoices", "units_sold", "revenue"
    )


def country_sales_updates(lines: DataFrame, t: SalesTables) -> DataFrame:
    """Streaming aggregate behind sales by country: country, n_customers, n_invoices, revenue."""
    located_invoices = t.invoice.select("invoice_id", "customer_id").join(
        t.store_customer.select("customer_id", "country"), "customer_id"
    )
    located = lines.join(located_invoices, "invoice_id")
    counted = _counted_aggregate(
        located, ["country"], {"n_customers": "customer_id", "n_invoices": "invoice_id"}
    )
    return counted.select("country", "n_customers", "n_invoices", "revenue")


def product_sales_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregate behind product sales, keyed by track id only; names are attached when the
    table is read, so the hit track is never joined line by line."""
    return lines.groupBy("track_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum(line_revenue()).cast(REVENUE).alias("revenue"),
    )


def start_view_stream(updates: DataFrame, table: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Bring the folder ``table`` up to date with the streaming aggregate ``updates`` and stop once
    everything available is processed (a scheduled incremental run)."""

    def replace_table(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(table)

    writer = updates.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.foreachBatch(replace_table).trigger(availableNow=True).start()
