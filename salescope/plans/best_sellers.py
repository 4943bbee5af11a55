"""Best sellers: top tracks, albums, artists and customers; revenue by genre and media format;
tracks that never sold; revenue per sales-support employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.money import money, percent
from salescope.operators.ranking import top_k, with_ranks
from salescope.plans.shared import customer_sales, track_sales, track_totals, with_artist_names
from salescope.sources.tables import SalesTables


def top_tracks(t: SalesTables, k: int = 10) -> DataFrame:
    """The k tracks with the highest revenue, with a dense revenue rank and units sold.

    Order: revenue (nulls last), units, track name, track id. The dense rank is computed on the
    k kept rows, which equals the rank among all sold tracks (ranks only look at earlier rows).
    Artists are looked up for the k kept rows only.
    """
    order = [F.desc_nulls_last("revenue"), F.desc("units_sold"), F.asc("track_name"), F.asc("track_id")]
    best = with_artist_names(top_k(track_sales(t), order, k), t)
    ranked = with_ranks(best, {"revenue_rank": ("dense_rank", [F.desc_nulls_last("revenue")])})
    return ranked.select(
        "revenue_rank", "track_id", "track_name", "artist_name", "units_sold",
        money("revenue").alias("revenue"),
    ).orderBy(*order)


def _album_sales(t: SalesTables) -> DataFrame:
    """Per album with sales whose album and artist exist: album_id, album_title, artist_id,
    units_sold, distinct_tracks_sold, revenue.

    Lines are summed per track, tracks per album, and only then joined to the album and artist
    tables, so those joins see one row per album instead of one per track.
    """
    per_track = track_totals(t).join(t.track.select("track_id", "album_id"), "track_id")
    per_album = per_track.groupBy("album_id").agg(
        F.sum("units_sold").alias("units_sold"),
        F.count(F.lit(1)).alias("distinct_tracks_sold"),
        F.sum("revenue").alias("revenue"),
    )
    albums = t.album.select("album_id", F.col("title").alias("album_title"), "artist_id")
    return per_album.join(albums, "album_id").join(t.artist.select("artist_id"), "artist_id", "left_semi")


def _artist_names(df: DataFrame, t: SalesTables) -> DataFrame:
    return df.join(t.artist.select("artist_id", F.col("name").alias("artist_name")), "artist_id")


def top_albums(t: SalesTables, k: int = 10) -> DataFrame:
    """The k albums with the highest revenue, with units and distinct tracks sold."""
    order = [F.desc_nulls_last("revenue"), F.asc("album_id")]
    best = _artist_names(top_k(_album_sales(t), order, k), t)
    return best.select(
        "album_id", "album_title", "artist_name", "units_sold", "distinct_tracks_sold",
        money("revenue").alias("revenue"),
    ).orderBy(*order)


def top_artists(t: SalesTables, k: int = 10) -> DataFrame:
    """The k artists (by id, so namesakes stay apart) with the highest revenue."""
    per_artist = _album_sales(t).groupBy("artist_id").agg(
        F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue")
    )
    order = [F.desc_nulls_last("revenue"), F.asc("artist_id")]
    best = _artist_names(top_k(per_artist, order, k), t)
    return best.select(
        "artist_id", "artist_name", "units_sold", money("revenue").alias("revenue")
    ).orderBy(*order)


def revenue_by_genre(t: SalesTables) -> DataFrame:
    """Revenue and units per genre, with its percent share of *all* line revenue.

    Lines need an existing track with an existing genre. The share's denominator includes lines
    of unknown tracks and tracks without a genre, so shares can total less than 100.

    One pass: lines are summed per track, tracks give their genre id (null when unknown), the
    result is summed per genre id, and the grand total is a window over those few rows before
    unmatched ids are dropped by the genre join.
    """
    per_track = track_totals(t).join(
        t.track.select("track_id", "genre_id"), "track_id", "left"
    )
    per_genre_id = per_track.groupBy("genre_id").agg(
        F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue")
    )
    with_total = per_genre_id.withColumn("_all", F.sum("revenue").over(Window.partitionBy()))
    genres = t.genre.select("genre_id", F.col("name").alias("genre"))
    return (
        with_total.join(genres, "genre_id")
        .select(
            "genre_id", "genre", "units_sold", money("revenue").alias("revenue"),
            percent("revenue", "_all").alias("revenue_share_percent"),
        )
        .orderBy(F.desc_nulls_last("revenue"), "genre_id")
        .drop("genre_id")
    )


def revenue_by_media_type(t: SalesTables) -> DataFrame:
    """Revenue and units per media format (lines need an existing track and media type)."""
    per_track = track_totals(t)
    media = t.media_type.select("media_type_id", F.col("name").alias("media_type"))
    per_media = (
        per_track.join(t.track.select("track_id", "media_type_id"), "track_id")
        .join(media, "media_type_id")
        .groupBy("media_type_id", "media_type")
        .agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"))
    )
    return (
        per_media.select("media_type_id", "media_type", "units_sold", money("revenue").alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), "media_type_id")
        .drop("media_type_id")
    )


def never_sold_tracks(t: SalesTables, limit: int = 20) -> DataFrame:
    """The first ``limit`` catalogue tracks that appear on no invoice line.

    Ordered by genre name (null first), track name and track id. Sold track ids are made
    distinct map-side before the anti join, so the hit track does not skew it.
    """
    sold = t.invoice_line.select("track_id").distinct()
    genres = t.genre.select("genre_id", F.col("name").alias("genre"))
    unsold = (
        t.track.select("track_id", F.col("name").alias("track_name"), "genre_id")
        .join(sold, "track_id", "left_anti")
        .join(genres, "genre_id", "left")
    )
    order = [F.asc_nulls_first("genre"), F.asc("track_name"), F.asc("track_id")]
    return top_k(unsold, order, limit).select("track_id", "track_name", "genre").orderBy(*order)


def top_customers(t: SalesTables, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue, with name and country as stored.

    Customers are ranked on their totals (existence checked by id); names and country are looked
    up for the k kept rows only.
    """
    order = [F.desc_nulls_last("revenue"), F.asc("customer_id")]
    best = top_k(customer_sales(t, ()), order, k).join(
        t.store_customer.select("customer_id", "first_name", "last_name", "country"), "customer_id"
    )
    return best.select(
        "customer_id", "first_name", "last_name", "country", money("revenue").alias("revenue")
    ).orderBy(*order)


def revenue_by_support_rep(t: SalesTables) -> DataFrame:
    """Customers, invoices and revenue handled by each sales-support employee.

    Customers with a null or unknown support rep drop out. The employee table is small, so the
    optimizer broadcasts it under its size threshold.
    """
    per_customer = customer_sales(t, ("support_rep_id",))
    employees = t.employee.select(
        F.col("employee_id").alias("support_rep_id"), "employee_id", "first_name", "last_name"
    )
    per_rep = (
        per_customer.join(employees, "support_rep_id")
        .groupBy("employee_id", "first_name", "last_name")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("n_invoices").alias("n_invoices"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return (
        per_rep.select(
            "employee_id", "first_name", "last_name", "n_customers", "n_invoices",
            money("revenue").alias("revenue"),
        )
        .orderBy(F.desc_nulls_last("revenue"), "employee_id")
    )
