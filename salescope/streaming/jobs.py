"""Entry points of the streaming and incremental jobs, taking a Spark session and a table folder.

Each stream job reads the folder's invoice-line files as a stream, processes everything
available, stops, and returns the maintained table. Running it again with the same ``out``
folder resumes from the saved progress in ``out/_checkpoint`` and only processes new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.money import money
from salescope.jobs import work_folder
from salescope.plans.shared import product_dimension
from salescope.sources.tables import SalesTables, load_tables
from salescope.streaming.daily_sales import DailySalesStore
from salescope.streaming.live_views import (
    country_sales_updates,
    monthly_sales_updates,
    product_sales_updates,
    read_line_stream,
    start_view_stream,
)

LINE_FILES = "invoice_line*.parquet"
REVENUE = T.DecimalType(38, 2)

MONTHLY_SCHEMA = T.StructType([
    T.StructField("year_month", T.StringType()), T.StructField("n_invoices", T.LongType()),
    T.StructField("units_sold", T.LongType()), T.StructField("revenue", REVENUE),
])
COUNTRY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("n_customers", T.LongType()),
    T.StructField("n_invoices", T.LongType()), T.StructField("revenue", REVENUE),
])
PRODUCT_SCHEMA = T.StructType([
    T.StructField("track_id", T.LongType()), T.StructField("units_sold", T.LongType()), T.StructField("revenue", REVENUE),
])


def line_source(spark: SparkSession, location: str) -> tuple[str, str | None]:
    """Where the invoice-line files of a table folder are, as (folder, file-name filter).

    ``<location>/invoice_line.parquet`` may be one file (the folder is watched for that name) or
    a folder of part files (watched as a whole, so new part files are picked up).
    """
    path = f"{location.rstrip('/')}/invoice_line.parquet"
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory():
        return path, "*.parquet"
    return location, LINE_FILES


def _run(spark: SparkSession, updates: DataFrame, out: str, schema: T.StructType) -> DataFrame:
    """Run the stream until everything available is processed; return the maintained table
    (empty, with ``schema``, if no line has arrived yet)."""
    table = f"{out.rstrip('/')}/table"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(table)
    start_view_stream(updates, table, f"{out.rstrip('/')}/_checkpoint").awaitTermination()
    return spark.read.schema(schema).parquet(table)


def run_monthly_sales_stream(spark: SparkSession, t: SalesTables, source: str, out: str,
                             file_glob: str | None = LINE_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the monthly sales table at ``out`` up to date with the line files under ``source``."""
    lines = read_line_stream(spark, source, file_glob, max_files_per_trigger)
    table = _run(spark, monthly_sales_updates(lines, t), out, MONTHLY_SCHEMA)
    return table.select(
        "year_month", "n_invoices", "units_sold", money("revenue").alias("revenue")
    ).orderBy("year_month")


def run_country_sales_stream(spark: SparkSession, t: SalesTables, source: str, out: str,
                             file_glob: str | None = LINE_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the sales-by-country table at ``out`` up to date with the line files under ``source``."""
    lines = read_line_stream(spark, source, file_glob, max_files_per_trigger)
    table = _run(spark, country_sales_updates(lines, t), out, COUNTRY_SCHEMA)
    return table.select(
        "country", "n_customers", "n_invoices", money("revenue").alias("revenue")
    ).orderBy(F.desc("revenue"), F.asc_nulls_first("country"))


def run_product_sales_stream(spark: SparkSession, t: SalesTables, source: str, out: str,
                             file_glob: str | None = LINE_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the product sales table at ``out`` up to date with the line files under ``source``."""
    lines = read_line_stream(spark, source, file_glob, max_files_per_trigger)
    table = _run(spark, product_sales_updates(lines), out, PRODUCT_SCHEMA)
    return table.join(product_dimension(t), "track_id").select(
        "track_id", "track_name", "artist_name", "genre", "units_sold", money("revenue").alias("revenue")
    )


def monthly_sales_stream(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    target = out or work_folder(spark, "monthly-sales-stream")
    source, file_glob = line_source(spark, location)
    return run_monthly_sales_stream(spark, load_tables(spark, location), source, target, file_glob)


def country_sales_stream(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    target = out or work_folder(spark, "country-sales-stream")
    source, file_glob = line_source(spark, location)
    return run_country_sales_stream(spark, load_tables(spark, location), source, target, file_glob)


def product_sales_stream(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    target = out or work_folder(spark, "product-sales-stream")
    source, file_glob = line_source(spark, location)
    return run_product_sales_stream(spark, load_tables(spark, location), source, target, file_glob)


def run_daily_sales_stream(spark: SparkSession, t: SalesTables, source: str, out: str,
                           file_glob: str | None = LINE_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the daily sales under ``out`` up to date with the line files under ``source``."""
    store = DailySalesStore(spark, out)
    lines = read_line_stream(spark, source, file_glob, max_files_per_trigger)
    store.follow(lines, t.invoice, f"{out.rstrip('/')}/_checkpoint")
    return store.daily_sales()


def daily_sales_stream(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    target = out or work_folder(spark, "daily-sales-stream")
    source, file_glob = line_source(spark, location)
    return run_daily_sales_stream(spark, load_tables(spark, location), source, target, file_glob)
