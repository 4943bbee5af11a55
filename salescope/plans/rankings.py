"""Product and customer rankings, ABC classification and revenue reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.money import money, percent
from salescope.operators.cumulative import abc_classified, abc_summary
from salescope.operators.quality import reconcile
from salescope.operators.ranking import top_k, top_n_per_group, with_ranks
from salescope.plans.shared import (
    customer_sales,
    dated_lines,
    track_genres,
    track_sales,
    track_totals,
    with_artist_names,
)
from salescope.plans.views import country_totals, month_totals, product_totals
from salescope.sources.tables import SalesTables


def rank_comparison(t: SalesTables, k: int = 15) -> DataFrame:
    """Top k tracks by revenue with row number, rank with gaps and dense rank side by side.

    Row numbers follow revenue, track name, track id; the two ranks look at revenue alone, so
    ties share a rank. All three are computed on the k kept rows, which gives the same values as
    ranking every sold track. Artists are looked up for the kept rows only.
    """
    order = [F.desc_nulls_last("revenue"), F.asc("track_name"), F.asc("track_id")]
    best = with_artist_names(top_k(track_sales(t), order, k), t)
    by_revenue = [F.desc_nulls_last("revenue")]
    ranked = with_ranks(best, {
        "row_num": ("row_number", order),
        "rank_with_gaps": ("rank", by_revenue),
        "dense_rank": ("dense_rank", by_revenue),
    })
    return ranked.select(
        "track_name", "artist_name", money("revenue").alias("revenue"), "row_num", "rank_with_gaps",
        "dense_rank",
    ).orderBy("row_num")


def top_tracks_per_genre(t: SalesTables, n: int = 3) -> DataFrame:
    """The n best-selling tracks inside each genre name; artists are looked up for kept rows only."""
    products = track_sales(t).join(track_genres(t).select("track_id", "genre"), "track_id")
    order = [F.desc_nulls_last("revenue"), F.desc("units_sold"), F.asc("track_name"), F.asc("track_id")]
    ranked = with_artist_names(top_n_per_group(products, ["genre"], order, n, "genre_rank"), t)
    return ranked.select(
        "genre", "genre_rank", "track_name", "artist_name", "units_sold", money("revenue").alias("revenue")
    ).orderBy("genre", "genre_rank")


def top_artists_per_genre(t: SalesTables, n: int = 2) -> DataFrame:
    """The n highest-earning artist names inside each genre, keeping ties at the cut.

    Artists are grouped by name, so namesakes merge.
    """
    per_artist = (
        product_totals(t)
        .where(F.col("genre").isNotNull() & F.col("artist_name").isNotNull())
        .groupBy("genre", "artist_name")
        .agg(F.sum("revenue").alias("revenue"))
    )
    ranked = top_n_per_group(per_artist, ["genre"], [F.desc_nulls_last("revenue")], n, "artist_rank", "rank")
    return ranked.select(
        "genre", "artist_name", money("revenue").alias("revenue"), "artist_rank"
    ).orderBy("genre", "artist_rank", "artist_name")


def _year_track_sales(t: SalesTables) -> DataFrame:
    """Exact units and revenue per (invoice year, track_id) over lines with an existing invoice."""
    return dated_lines(t).groupBy("year", "track_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"), F.sum("revenue").alias("revenue")
    )


def top_tracks_per_year(t: SalesTables, n: int = 3) -> DataFrame:
    """The n best-selling tracks of each invoice year (tracks must exist)."""
    per_track = _year_track_sales(t).join(
        t.track.select("track_id", F.col("name").alias("track_name")), "track_id"
    )
    order = [F.desc_nulls_last("revenue"), F.desc("units_sold"), F.asc("track_name"), F.asc("track_id")]
    ranked = top_n_per_group(per_track, ["year"], order, n, "track_rank")
    return ranked.select(
        "year", "track_rank", "track_id", "track_name", "units_sold", money("revenue").alias("revenue")
    ).orderBy("year", "track_rank")


def top_artist_per_year(t: SalesTables) -> DataFrame:
    """The highest-earning artist (by id) of each invoice year; track, album and artist must exist."""
    tracks = t.track.select("track_id", "album_id")
    albums = t.album.select("album_id", "artist_id")
    artists = t.artist.select("artist_id", F.col("name").alias("artist_name"))
    per_artist = (
        _year_track_sales(t).join(tracks, "track_id").join(albums, "album_id")
        .groupBy("year", "artist_id").agg(F.sum("revenue").alias("revenue"))
        .join(artists, "artist_id")
    )
    order = [F.desc_nulls_last("revenue"), F.asc("artist_name"), F.asc("artist_id")]
    best = top_n_per_group(per_artist, ["year"], order, 1, "_rank")
    return best.select("year", "artist_name", money("revenue").alias("revenue")).orderBy("year")


def _summary(df: DataFrame, count_name: str) -> DataFrame:
    return df.select("class", count_name, money("class_revenue").alias("class_revenue"))


def artist_abc_classes(t: SalesTables, a: int = 50, b: int = 80) -> DataFrame:
    """ABC classes of artist names by cumulative revenue share (namesakes merge)."""
    per_artist = (
        product_totals(t).where(F.col("artist_name").isNotNull())
        .groupBy("artist_name").agg(F.sum("revenue").alias("revenue"))
    )
    order = [F.desc_nulls_last("revenue"), F.asc("artist_name")]
    return _summary(abc_summary(per_artist, order, "revenue", "n_artists", a, b), "n_artists")


def customer_abc_classes(t: SalesTables, a: int = 50, b: int = 80) -> DataFrame:
    """ABC classes of buying customers by cumulative revenue share."""
    per_customer = customer_sales(t, ()).select("customer_id", "revenue")
    order = [F.desc_nulls_last("revenue"), F.asc("customer_id")]
    return _summary(abc_summary(per_customer, order, "revenue", "n_customers", a, b), "n_customers")


def album_abc_classes(t: SalesTables, a: int = 50, b: int = 80) -> DataFrame:
    """ABC classes of albums by cumulative revenue share; lines need an existing track and album."""
    per_album = (
        track_totals(t)
        .join(t.track.select("track_id", "album_id"), "track_id")
        .join(t.album.select("album_id"), "album_id")
        .groupBy("album_id").agg(F.sum("revenue").alias("revenue"))
    )
    order = [F.desc_nulls_last("revenue"), F.asc("album_id")]
    return _summary(abc_summary(per_album, order, "revenue", "n_albums", a, b), "n_albums")


def track_abc_classes(t: SalesTables, a: int = 50, b: int = 80) -> DataFrame:
    """ABC class of every sold track, with its cumulative revenue share rounded for display."""
    per_track = track_totals(t).join(t.track.select("track_id"), "track_id")
    order = [F.desc_nulls_last("revenue"), F.asc("track_id")]
    classified = abc_classified(per_track.select("track_id", "revenue"), order, "revenue", a, b)
    return classified.select(
        "track_id", money("revenue").alias("revenue"),
        percent("running", "total").alias("cumulative_share_percent"), "class",
    )


def revenue_reconciliation(t: SalesTables) -> DataFrame:
    """Total revenue computed five ways side by side; differences are reported, not asserted."""
    per_track = track_totals(t)
    totals = reconcile({
        "invoice_total": t.invoice.agg(F.sum("total")),
        "by_country": country_totals(t).agg(F.sum("revenue")),
        "by_month": month_totals(t).agg(F.sum("revenue")),
        "by_product": per_track.join(t.track.select("track_id"), "track_id").agg(F.sum("revenue")),
        "by_genre": per_track.join(track_genres(t), "track_id").agg(F.sum("revenue")),
    })
    return totals.select(*[money(c).alias(c) for c in totals.columns])
