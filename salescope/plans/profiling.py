"""Data profiling and quality checks over the raw store tables.

These reports read the tables as stored and count what a downstream report would silently drop
or double count: missing and null keys, repeated rows, prices that differ from the catalogue,
invoices whose stated total disagrees with their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.money import line_revenue, money
from salescope.operators.quality import column_null_counts as null_counts_of
from salescope.operators.quality import duplicate_counts, orphan_counts, row_count, sums_without_copies, tasks_for, union_all
from salescope.plans.shared import invoice_countries, join_lines, product_dimension, with_artist_names
from salescope.sources.tables import SalesTables

# How the store names each table in its own reports.
STORE_LABELS = {
    "artist": "Artist",
    "album": "Album",
    "track": "Track",
    "genre": "Genre",
    "media_type": "MediaType",
    "store_customer": "Customer",
    "employee": "Employee",
    "invoice": "Invoice",
    "invoice_line": "InvoiceLine",
}

# Every reference between store tables: (child table, child column, parent table, parent column).
RELATIONS = [
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
    ("invoice", "customer_id", "store_customer", "customer_id"),
    ("track", "album_id", "album", "album_id"),
    ("album", "artist_id", "artist", "artist_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("track", "media_type_id", "media_type", "media_type_id"),
    ("store_customer", "support_rep_id", "employee", "employee_id"),
    ("employee", "reports_to", "employee", "employee_id"),
]


def table_row_counts(t: SalesTables) -> DataFrame:
    """Row count of each store table, labelled as the store names it."""
    tables = dict(t.items())
    return union_all([row_count(tables[name], label) for name, label in STORE_LABELS.items()])


def load_report(t: SalesTables) -> DataFrame:
    """Row count of each loaded table under its lower-case name."""
    return union_all([row_count(df, name) for name, df in t.items()])


def sales_date_range(t: SalesTables) -> DataFrame:
    """Number of invoices with the first and last invoice date (invoices without lines count)."""
    return t.invoice.agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.min("invoice_date").alias("first_invoice"),
        F.max("invoice_date").alias("last_invoice"),
    )


def denormalized_sales_lines(t: SalesTables) -> DataFrame:
    """One wide row per line whose invoice, customer and track exist; album, artist and genre
    are optional.

    Lines join their invoice on ``invoice_id`` and the product on ``track_id``; on both keys the lines
    of hot values are spread over all tasks.
    """
    lines = t.invoice_line.select("invoice_id", "track_id", "unit_price", "quantity")
    located = join_lines(t, lines, invoice_countries(t).select("invoice_id", "invoice_date", "country"), "invoice_id")
    products = product_dimension(t).select("track_id", "track_name", "album_title", "artist_name", "genre")
    wide = join_lines(t, located, products, "track_id")
    return wide.select(
        "invoice_id", "invoice_date", "country", "track_name", "album_title", "artist_name", "genre",
        "unit_price", "quantity",
    )


def sales_line_detail(t: SalesTables, limit: int = 10) -> DataFrame:
    """A preview of ``limit`` arbitrary denormalised sales lines for a person to read.

    The lines that have an invoice, customer and track are found on ids alone. ``limit`` of them
    are taken once, and only these few are joined to their details.
    """
    lines = t.invoice_line.select("invoice_id", "track_id", "unit_price", "quantity")
    shown = join_lines(t, lines, invoice_countries(t).select("invoice_id"), "invoice_id", "left_semi")
    shown = F.broadcast(join_lines(t, shown, t.track.select("track_id"), "track_id", "left_semi").limit(limit))
    header = t.invoice.select("invoice_id", "customer_id", "invoice_date").join(shown, "invoice_id")
    located = t.store_customer.select("customer_id", "country").join(F.broadcast(header), "customer_id")
    names = t.track.select("track_id", F.col("name").alias("track_name"), "album_id", "genre_id")
    named = with_artist_names(names.join(F.broadcast(located), "track_id"), t)
    albums = t.album.select("album_id", F.col("title").alias("album_title"))
    genres = t.genre.select("genre_id", F.col("name").alias("genre"))
    return named.join(albums, "album_id", "left").join(genres, "genre_id", "left").select(
        "invoice_id", "invoice_date", "country", "track_name", "album_title", "artist_name", "genre",
        "unit_price", "quantity",
    )


def line_vs_invoice_revenue(t: SalesTables) -> DataFrame:
    """Grand total of line revenue beside the grand total of invoice totals."""
    lines = t.invoice_line.agg(F.sum(line_revenue()).alias("line_revenue"))
    invoices = t.invoice.agg(F.sum("total").alias("invoice_revenue"))
    return lines.crossJoin(invoices).select(
        money("line_revenue").alias("line_revenue"), money("invoice_revenue").alias("invoice_revenue")
    )


def _orphan_line_count(t: SalesTables) -> DataFrame:
    per_track = t.invoice_line.groupBy("track_id").agg(F.count(F.lit(1)).alias("_n"))
    missing = per_track.join(t.track.select("track_id"), "track_id", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_invoice_lines"))


def null_and_orphan_counts(t: SalesTables) -> DataFrame:
    """Tracks with a null album or genre id, customers with a null country, and lines whose track
    is not in the catalogue."""
    tracks = t.track.agg(
        F.count_if(F.col("album_id").isNull()).alias("tracks_without_album"),
        F.count_if(F.col("genre_id").isNull()).alias("tracks_without_genre"),
    )
    customers = t.store_customer.agg(F.count_if(F.col("country").isNull()).alias("customers_without_country"))
    return tracks.crossJoin(customers).crossJoin(_orphan_line_count(t))


def catalog_coverage(t: SalesTables) -> DataFrame:
    """Catalogue size split into tracks sold at least once and tracks never sold."""
    sold_ids = t.invoice_line.select("track_id").distinct()
    tracks = t.track.select("track_id")
    sold = tracks.join(sold_ids, "track_id", "left_semi").agg(F.count(F.lit(1)).alias("tracks_sold"))
    catalogue = tracks.agg(F.count(F.lit(1)).alias("tracks_in_catalog"))
    return catalogue.crossJoin(sold).select(
        "tracks_in_catalog", "tracks_sold", (F.col("tracks_in_catalog") - F.col("tracks_sold")).alias("tracks_never_sold")
    )


def price_quantity_profile(t: SalesTables) -> DataFrame:
    """Number of lines and revenue for each (unit price, quantity); a null price is its own group."""
    return (
        t.invoice_line.groupBy("unit_price", "quantity")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(line_revenue()).alias("revenue"))
        .select("unit_price", "quantity", "n_lines", money("revenue").alias("revenue"))
        .orderBy(F.asc_nulls_first("unit_price"), F.asc_nulls_first("quantity"))
    )


def _price_mismatch_count(t: SalesTables) -> DataFrame:
    per_price = t.invoice_line.where(F.col("unit_price").isNotNull()).groupBy("track_id", "unit_price").agg(
        F.count(F.lit(1)).alias("_n")
    )
    catalogue = t.track.select("track_id", F.col("unit_price").alias("_catalog_price"))
    differing = per_price.join(catalogue, "track_id").where(F.col("unit_price") != F.col("_catalog_price"))
    return differing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("invoice_lines_price_mismatch"))


def join_safety_checks(t: SalesTables) -> DataFrame:
    """Lines priced unlike the catalogue, invoices without lines, customers without invoices and
    track names carried by more than one track."""
    invoiced = t.invoice_line.select("invoice_id").distinct()
    without_lines = t.invoice.select("invoice_id").join(invoiced, "invoice_id", "left_anti").agg(
        F.count(F.lit(1)).alias("invoices_without_lines")
    )
    buyers = t.invoice.select("customer_id").distinct()
    without_invoices = t.store_customer.select("customer_id").join(buyers, "customer_id", "left_anti").agg(
        F.count(F.lit(1)).alias("customers_without_invoices")
    )
    shared_names = (
        t.track.groupBy("name").agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("name").isNotNull() & (F.col("_n") > 1)).alias("duplicate_track_names"))
    )
    return _price_mismatch_count(t).crossJoin(without_lines).crossJoin(without_invoices).crossJoin(shared_names)


def price_mismatch_lines(t: SalesTables) -> DataFrame:
    """Every line (repeats included) charged a price other than its track's catalogue price.

    The lines of hot tracks are spread over all tasks.
    """
    catalogue = t.track.select("track_id", F.col("unit_price").alias("catalog_price"))
    priced = join_lines(t, t.invoice_line, catalogue, "track_id")
    differing = priced.where(
        F.col("unit_price").isNotNull() & F.col("catalog_price").isNotNull()
        & (F.col("unit_price") != F.col("catalog_price"))
    )
    return differing.select(
        "invoice_line_id", "invoice_id", "track_id", F.col("unit_price").alias("line_price"),
        "catalog_price", "quantity",
    )


def month_coverage(t: SalesTables) -> DataFrame:
    """Number of distinct months with at least one invoice, per calendar year (year as text)."""
    months = t.invoice.groupBy(
        F.date_format("invoice_date", "yyyy").alias("year"), F.date_format("invoice_date", "MM").alias("_month")
    ).count()
    return months.groupBy("year").agg(F.count(F.lit(1)).alias("months_with_sales")).orderBy("year")


def column_null_counts(t: SalesTables) -> DataFrame:
    """Number of nulls in every declared column of every store table."""
    return union_all([null_counts_of(df, name) for name, df in t.items()])


def orphan_key_counts(t: SalesTables) -> DataFrame:
    """For every reference between store tables, rows and distinct keys pointing to a missing row."""
    tables = dict(t.items())
    return union_all([
        orphan_counts(tables[child], ckey, tables[parent], pkey, f"{child}.{ckey}->{parent}")
        for child, ckey, parent, pkey in RELATIONS
    ])


def duplicate_key_counts(t: SalesTables) -> DataFrame:
    """Per table: rows, distinct and repeated first-column keys, and exact repeat rows."""
    return union_all([duplicate_counts(df, name, df.columns[0]) for name, df in t.items()])


def invoice_total_mismatches(t: SalesTables) -> DataFrame:
    """Invoices whose stated total differs from the revenue of their own lines.

    Each invoice_line_id counts once (repeats are reload copies). Even an invoice holding a large share
    of all lines reaches the join with ``invoice`` as one row.
    """
    tasks = tasks_for(t.invoice_line.count())
    lines = t.invoice_line.select("invoice_id", "invoice_line_id", line_revenue().alias("_revenue"))
    per_invoice = sums_without_copies(lines, ["invoice_id"], "invoice_line_id", ["_revenue"], tasks)
    stated = t.invoice.select("invoice_id", "total").repartition(tasks, "invoice_id")
    checked = stated.join(per_invoice, "invoice_id", "left").select(
        "invoice_id", "total",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(18,2)").alias("line_revenue"),
    )
    return checked.where(F.col("total") != F.col("line_revenue")).select(
        "invoice_id", "total", "line_revenue",
        (F.col("total") - F.col("line_revenue")).cast("decimal(18,2)").alias("difference"),
    )
