"""Report export: the catalogue of reports by topic, CSV output of one report, and the whole
batch run that loads the tables, builds the shared views once and writes the chosen reports.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salescope.plans import (
    approximate,
    baskets,
    best_sellers,
    breakdowns,
    customers,
    genre_paths,
    geography,
    loyalty,
    profiling,
    rankings,
    recommendations,
    time_series,
    views,
)
from salescope.sources.csv import read_csv, write_csv
from salescope.sources.tables import SalesTables, load_tables

Report = Callable[[SalesTables], DataFrame]

# Every report that takes only the tables, with the topic folder it is exported to.
REPORTS: dict[str, tuple[str, Report]] = {
    # Profiling and data quality
    "table_row_counts": ("1_database_exploration", profiling.table_row_counts),
    "sales_date_range": ("1_database_exploration", profiling.sales_date_range),
    "sales_line_detail": ("1_database_exploration", profiling.sales_line_detail),
    "line_vs_invoice_revenue": ("1_database_exploration", profiling.line_vs_invoice_revenue),
    "null_and_orphan_counts": ("1_database_exploration", profiling.null_and_orphan_counts),
    "catalog_coverage": ("1_database_exploration", profiling.catalog_coverage),
    "price_quantity_profile": ("1_database_exploration", profiling.price_quantity_profile),
    "join_safety_checks": ("1_database_exploration", profiling.join_safety_checks),
    "month_coverage": ("1_database_exploration", profiling.month_coverage),
    # Best sellers
    "top_tracks": ("2_top_selling_products", best_sellers.top_tracks),
    "top_albums": ("2_top_selling_products", best_sellers.top_albums),
    "top_artists": ("2_top_selling_products", best_sellers.top_artists),
    "revenue_by_genre": ("2_top_selling_products", best_sellers.revenue_by_genre),
    "revenue_by_media_type": ("2_top_selling_products", best_sellers.revenue_by_media_type),
    "never_sold_tracks": ("2_top_selling_products", best_sellers.never_sold_tracks),
    # Geography
    "sales_by_country": ("3_revenue_by_country", views.sales_by_country),
    "country_kpis": ("3_revenue_by_country", geography.country_kpis),
    "country_revenue_share": ("3_revenue_by_country", geography.country_revenue_share),
    "revenue_by_region": ("3_revenue_by_country", geography.revenue_by_region),
    "top_genres_in_top_countries": ("3_revenue_by_country", geography.top_genres_in_top_countries),
    # Time series
    "monthly_sales": ("4_monthly_sales_analysis", views.monthly_sales),
    "month_over_month_growth": ("4_monthly_sales_analysis", time_series.month_over_month_growth),
    "year_over_year_growth": ("4_monthly_sales_analysis", time_series.year_over_year_growth),
    "cumulative_revenue": ("4_monthly_sales_analysis", time_series.cumulative_revenue),
    "moving_average_revenue": ("4_monthly_sales_analysis", time_series.moving_average_revenue),
    "seasonality": ("4_monthly_sales_analysis", time_series.seasonality),
    "best_and_worst_months": ("4_monthly_sales_analysis", time_series.best_and_worst_months),
    # Rankings
    "product_sales": ("5_product_ranking", views.product_sales),
    "rank_comparison": ("5_product_ranking", rankings.rank_comparison),
    "top_tracks_per_genre": ("5_product_ranking", rankings.top_tracks_per_genre),
    "best_track_per_country": ("5_product_ranking", geography.best_track_per_country),
    "top_artists_per_genre": ("5_product_ranking", rankings.top_artists_per_genre),
    "artist_abc_classes": ("5_product_ranking", rankings.artist_abc_classes),
    "top_artist_per_year": ("5_product_ranking", rankings.top_artist_per_year),
    "revenue_reconciliation": ("5_product_ranking", rankings.revenue_reconciliation),
    # Further reports of the same topics
    "denormalized_sales_lines": ("1_database_exploration", profiling.denormalized_sales_lines),
    "price_mismatch_lines": ("1_database_exploration", profiling.price_mismatch_lines),
    "column_null_counts": ("1_database_exploration", profiling.column_null_counts),
    "orphan_key_counts": ("1_database_exploration", profiling.orphan_key_counts),
    "duplicate_key_counts": ("1_database_exploration", profiling.duplicate_key_counts),
    "invoice_total_mismatches": ("1_database_exploration", profiling.invoice_total_mismatches),
    "top_customers": ("2_top_selling_products", best_sellers.top_customers),
    "revenue_by_support_rep": ("2_top_selling_products", best_sellers.revenue_by_support_rep),
    "revenue_by_manager": ("2_top_selling_products", breakdowns.revenue_by_manager),
    "sales_cube": ("3_revenue_by_country", breakdowns.sales_cube),
    "revenue_change_points": ("3_revenue_by_country", breakdowns.revenue_change_points),
    "top_genres_per_country": ("3_revenue_by_country", geography.top_genres_per_country),
    "revenue_by_country_and_genre": ("3_revenue_by_country", geography.revenue_by_country_and_genre),
    "monthly_sales_by_country": ("3_revenue_by_country", geography.monthly_sales_by_country),
    "country_month_over_month_growth": ("3_revenue_by_country", geography.country_month_over_month_growth),
    "country_cumulative_revenue": ("3_revenue_by_country", geography.country_cumulative_revenue),
    "monthly_sales_by_region": ("3_revenue_by_country", geography.monthly_sales_by_region),
    "region_year_over_year_growth": ("3_revenue_by_country", geography.region_year_over_year_growth),
    "seasonality_by_region": ("3_revenue_by_country", geography.seasonality_by_region),
    "forecast_monthly_revenue": ("4_monthly_sales_analysis", time_series.forecast_monthly_revenue),
    "year_to_date_revenue": ("4_monthly_sales_analysis", time_series.year_to_date_revenue),
    "genre_moving_average_revenue": ("4_monthly_sales_analysis", time_series.genre_moving_average_revenue),
    "genre_share_by_year": ("4_monthly_sales_analysis", time_series.genre_share_by_year),
    "basket_pairs": ("5_product_ranking", baskets.basket_pairs),
    "top_tracks_per_year": ("5_product_ranking", rankings.top_tracks_per_year),
    "customer_abc_classes": ("5_product_ranking", rankings.customer_abc_classes),
    "album_abc_classes": ("5_product_ranking", rankings.album_abc_classes),
    "track_abc_classes": ("5_product_ranking", rankings.track_abc_classes),
    "customer_sales_summary": ("6_customers", geography.customer_sales_summary),
    "cohort_retention": ("6_customers", customers.cohort_retention),
    "support_rep_monthly_sales": ("6_customers", customers.support_rep_monthly_sales),
    "customer_lifetime_value": ("6_customers", customers.customer_lifetime_value),
    "customer_rfm_scores": ("6_customers", customers.customer_rfm_scores),
    "customer_survival": ("6_customers", loyalty.customer_survival),
    "genre_paths": ("6_customers", genre_paths.genre_paths),
    "buying_streaks": ("6_customers", loyalty.buying_streaks),
    "predict_repeat_buyers": ("6_customers", loyalty.predict_repeat_buyers),
    "recommend_tracks": ("6_customers", recommendations.recommend_tracks),
    "approx_buyers_by_country": ("7_approximate", approximate.approx_buyers_by_country),
    "approx_top_tracks": ("7_approximate", approximate.approx_top_tracks),
    "approx_invoice_value_quantiles": ("7_approximate", approximate.approx_invoice_value_quantiles),
}

# Reports exported by a default batch run.
DEFAULT_EXPORT = (
    "top_tracks", "top_albums", "top_artists", "revenue_by_genre",
    "sales_by_country", "revenue_by_region",
    "monthly_sales", "month_over_month_growth", "year_over_year_growth",
    "rank_comparison", "top_tracks_per_genre",
)

MANIFEST_SCHEMA = T.StructType([
    T.StructField("report_key", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def report_folder(out: str, key: str) -> str:
    topic, _ = REPORTS[key]
    return f"{out.rstrip('/')}/{topic}/{key}"


def write_report_csv(report: DataFrame, folder: str) -> DataFrame:
    """Write ``report`` as CSV to ``folder`` (replacing earlier output) and read it back."""
    write_csv(report, folder)
    return read_csv(report.sparkSession, folder, report.schema)


def _empty_earlier_reports(spark: SparkSession, out: str, keys: Sequence[str]) -> None:
    """Empty the folders of reports that an earlier run left under ``out`` and this run doesn't write.

    A folder without data files stays: replacing output is Spark's overwrite, and nothing else in the
    output folder, whoever put it there, is touched."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out.rstrip('/')}/*/*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = {(f.getPath().getParent().getName(), f.getPath().getName()) for f in found}
    nothing = spark.createDataFrame([], "report string, part int")
    for key, (topic, _) in REPORTS.items():
        if key not in keys and (topic, key) in folders:
            nothing.write.mode("overwrite").partitionBy("part").csv(report_folder(out, key))


def export_reports(
    spark: SparkSession, location: str, out: str, keys: Sequence[str] = DEFAULT_EXPORT, fmt: str = "parquet",
    parallel: int = 4,
) -> DataFrame:
    """Whole batch run: load, build the shared aggregates once, write each chosen report as CSV.

    Each report goes to ``out/<topic>/<key>``, replacing an earlier one; reports of an earlier run that
    are not chosen now are emptied first. The aggregates that the chosen reports share, and no others,
    are computed once; the reports then run as up to ``parallel`` concurrent Spark jobs, which keeps
    the cluster busy while small reports finish. Returns one row per written report with its topic
    folder and row count (counted from what was written).
    """
    unknown = [k for k in keys if k not in REPORTS]
    if unknown:
        raise KeyError(f"unknown report keys: {unknown}")
    tables = views.prepare(load_tables(spark, location, fmt))

    def write(key: str) -> tuple[str, str, int]:
        written = write_report_csv(reports[key], report_folder(out, key))
        return key, REPORTS[key][0], written.count()

    _empty_earlier_reports(spark, out, keys)
    reports = {key: REPORTS[key][1](tables) for key in keys}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(write, keys))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)
