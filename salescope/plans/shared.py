"""Intermediate relations shared by many reports.

They follow one rule: aggregate invoice lines by the join key *before* joining a dimension.
Lines are the largest table and are skewed on ``track_id``; grouping first lets Spark combine
map-side (partial aggregation), so each key reaches the shuffle join as one row and the join
input shrinks to the size of the dimension.

Distinct counts are staged the same way: lines become one row per invoice, invoices one row per
customer, so "distinct invoices" and "distinct customers" are plain row counts of the next
stage. This avoids the ``Expand`` that two ``countDistinct`` calls in one aggregate produce.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.calendar import year_month, year_of
from salescope.functions.money import line_revenue
from salescope.operators.cumulative import stored
from salescope.operators.joins import join_splitting_hot_keys, left_join_skipping_nulls
from salescope.operators.sketches import hot_keys
from salescope.sources.tables import SalesTables


# Hot keys found in this process, per (table path, file version, column).
_HOT_KEYS: dict[tuple, list[int]] = {}


def hot_table_keys(t: SalesTables, table: str, column: str) -> list[int]:
    """Hot values of ``table.column``: at most a few hundred values, found by one sampled pass
    over that column. They depend only on the stored data, so they are found once per table
    version in this process (and once per ``SalesTables`` when the version is unknown)."""
    version = t.shared.get("versions", {}).get(table)
    memo = f"hot:{table}.{column}"
    if memo not in t.shared:
        cached = _HOT_KEYS.get((version, column)) if version else None
        if cached is None:
            cached = hot_keys(getattr(t, table), column)
            if version:
                _HOT_KEYS[(version, column)] = cached
        t.shared[memo] = cached
    return t.shared[memo]


def hot_line_keys(t: SalesTables, column: str) -> list[int]:
    """Hot values of an invoice-line key column (``invoice_id`` or ``track_id``)."""
    return hot_table_keys(t, "invoice_line", column)


def join_lines(t: SalesTables, lines: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join (a projection of) the invoice lines to a dimension with unique ``key``, spreading the lines
    of an invoice or track that holds a large share of them over many tasks."""
    return join_splitting_hot_keys(lines, dim, key, how, hot=hot_line_keys(t, key))


def lines_by(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Units and exact revenue of invoice lines per ``keys`` (repeats included)."""
    return lines.groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum(line_revenue()).alias("revenue"),
    )


def shared_aggregate(t: SalesTables, name: str, build: Callable[[SalesTables], DataFrame]) -> DataFrame:
    """``build(t)``; if ``t`` was prepared for several reports, one stored copy that they all use."""
    if not t.shared.get("store"):
        return build(t)
    if name not in t.shared:
        t.shared[name] = stored(build(t))
    return t.shared[name]


def track_totals(t: SalesTables) -> DataFrame:
    """Units and exact revenue per track id on the lines, whether the track exists or not."""
    return shared_aggregate(t, "track_totals", lambda t: lines_by(t.invoice_line, ["track_id"]))


def invoice_sales(t: SalesTables) -> DataFrame:
    """One row per invoice that exists and has lines.

    Columns: invoice_id, customer_id, invoice_date, year_month, year, units_sold, revenue.
    The line aggregate is hash-partitioned by invoice_id, so the join to ``invoice`` reuses it.
    """
    per_invoice = lines_by(t.invoice_line, ["invoice_id"])
    header = t.invoice.select("invoice_id", "customer_id", "invoice_date")
    return per_invoice.join(header, "invoice_id").select(
        "invoice_id", "customer_id", "invoice_date",
        year_month("invoice_date").alias("year_month"),
        year_of("invoice_date").alias("year"),
        "units_sold", "revenue",
    )


def customer_sales(t: SalesTables, customer_columns: Sequence[str] = ("country",)) -> DataFrame:
    """One row per existing customer with lines on existing invoices.

    Columns: customer_id, the chosen ``customer_columns``, n_invoices, units_sold, revenue,
    first_purchase, last_purchase.
    Invoices are grouped per customer before joining ``store_customer``, so the reseller that
    holds a large share of invoices reaches the join as a single row.
    """
    per_customer = invoice_sales(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )
    return per_customer.join(t.store_customer.select("customer_id", *customer_columns), "customer_id")


def invoice_countries(t: SalesTables) -> DataFrame:
    """``invoice_id -> customer_id, country, invoice_date`` for invoices whose customer exists.

    The join spreads the invoices of hot customers (a reseller holding a few percent of them).
    """
    header = t.invoice.select("invoice_id", "customer_id", "invoice_date")
    customers = t.store_customer.select("customer_id", "country")
    return join_splitting_hot_keys(header, customers, "customer_id", "inner", hot=hot_table_keys(t, "invoice", "customer_id"))


def dated_lines(t: SalesTables) -> DataFrame:
    """Lines whose invoice exists, with invoice_id, track_id, quantity, revenue, invoice_date,
    year_month and year.

    Lines are joined to their invoice directly (hot invoices split off): (invoice, track) pairs
    are nearly unique, so grouping by them first would cost a line-sized shuffle without
    shrinking the data. Callers aggregate right after, by month or year and track, with map-side
    partial aggregation.
    """
    lines = t.invoice_line.select("invoice_id", "track_id", "quantity", line_revenue().alias("revenue"))
    header = t.invoice.select("invoice_id", "invoice_date")
    return join_lines(t, lines, header, "invoice_id").withColumns(
        {"year_month": year_month("invoice_date"), "year": year_of("invoice_date")}
    )


def country_line_sales(t: SalesTables, keys: Sequence[str]) -> DataFrame:
    """Units and revenue per (country, *keys) over lines whose invoice and customer exist.

    ``keys`` are line or invoice columns such as ``track_id`` or ``year_month``. Lines are joined
    straight to their invoice's country (hot invoices split off) and then aggregated.
    """
    lines = t.invoice_line.select("invoice_id", "track_id", "quantity", line_revenue().alias("revenue"))
    located = join_lines(t, lines, invoice_countries(t), "invoice_id").withColumns(
        {"year_month": year_month("invoice_date"), "year": year_of("invoice_date")}
    )
    return located.groupBy("country", *keys).agg(
        F.sum("quantity").cast("bigint").alias("units_sold"), F.sum("revenue").alias("revenue")
    )


def product_dimension(t: SalesTables) -> DataFrame:
    """One row per track: track_id, track_name, album_id, genre_id, media_type_id, artist_id,
    album_title, artist_name and genre; album, artist and genre columns are null when the id is
    null or dangles.

    No join here carries a broadcast hint: the optimizer broadcasts a side only when its estimated
    size is under ``spark.sql.autoBroadcastJoinThreshold`` (the small genre table always is), and
    adaptive execution re-checks album and artist, which grow with the catalogue, at run time.
    """
    tracks = t.track.select(
        "track_id", F.col("name").alias("track_name"), "album_id", "genre_id", "media_type_id"
    )
    albums = t.album.select("album_id", F.col("title").alias("album_title"), "artist_id")
    artists = t.artist.select("artist_id", F.col("name").alias("artist_name"))
    genres = t.genre.select("genre_id", F.col("name").alias("genre"))
    with_album = left_join_skipping_nulls(tracks, albums, "album_id")
    with_artist = left_join_skipping_nulls(with_album, artists, "artist_id")
    return with_artist.join(genres, "genre_id", "left")


def track_genres(t: SalesTables) -> DataFrame:
    """``track_id -> genre_id, genre`` for tracks whose genre exists (inner join)."""
    genres = t.genre.select("genre_id", F.col("name").alias("genre"))
    return t.track.select("track_id", "genre_id").join(genres, "genre_id")


def track_sales(t: SalesTables) -> DataFrame:
    """Exact units and revenue per sold track that exists, with its name, album and genre ids."""
    tracks = t.track.select("track_id", F.col("name").alias("track_name"), "album_id", "genre_id")
    return track_totals(t).join(tracks, "track_id")


def with_artist_names(df: DataFrame, t: SalesTables) -> DataFrame:
    """Add ``artist_name`` (through the album; null when missing) to a small set of track rows.

    Used after a top-k or top-n cut: only the kept rows are joined, instead of every sold track.
    """
    albums = t.album.select("album_id", "artist_id")
    artists = t.artist.select("artist_id", F.col("name").alias("artist_name"))
    with_album = left_join_skipping_nulls(df, albums, "album_id")
    return left_join_skipping_nulls(with_album, artists, "artist_id")
