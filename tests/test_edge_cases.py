"""Hand-worked edge cases: rounding, ties, missing references, gaps, ABC bounds, empty input."""

from __future__ import annotations

from salescope.plans import best_sellers, geography, profiling, rankings, time_series, views
from tests.builders import (
    album,
    customer,
    default_genres,
    default_media,
    invoice,
    line,
    tables,
    track,
    ts,
)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_half_cent_average_rounds_half_away_from_zero(spark):
    t = tables(
        spark,
        store_customer=[customer(1, "Norway")],
        invoice=[invoice(1, 1, ts(2020, 1)), invoice(2, 1, ts(2020, 2))],
        invoice_line=[line(1, 1, 1, 0.05), line(2, 2, 1, 0.00)],
        track=[track(1, "a")],
    )
    assert rows(geography.country_kpis(t), "avg_invoice_value", "revenue_per_customer") == [(0.03, 0.05)]


def _three_tracks(spark, revenues, names=None):
    names = names or [f"t{i}" for i in range(len(revenues))]
    return tables(
        spark,
        track=[track(i + 1, names[i], genre_id=1) for i in range(len(revenues))],
        invoice_line=[line(i + 1, 1, i + 1, r) for i, r in enumerate(revenues)],
        invoice=[invoice(1, 1, ts(2020, 1))],
        genre=default_genres(),
    )


def test_rank_ties_keep_row_numbers_unique(spark):
    t = _three_tracks(spark, [5, 5, 3])
    got = rows(rankings.rank_comparison(t), "revenue", "row_num", "rank_with_gaps", "dense_rank")
    assert got == [(5.0, 1, 1, 1), (5.0, 2, 1, 1), (3.0, 3, 3, 2)]
    assert rows(best_sellers.top_tracks(t), "revenue_rank") == [(1,), (1,), (2,)]


def test_ties_at_the_cut_are_kept(spark):
    t = tables(
        spark,
        artist=[(i, f"artist{i}") for i in range(1, 5)],
        album=[album(i, f"al{i}", i) for i in range(1, 5)],
        track=[track(i, f"t{i}", album_id=i, genre_id=1) for i in range(1, 5)],
        invoice_line=[line(i, 1, i, r) for i, r in zip(range(1, 5), [9, 5, 5, 1])],
        genre=default_genres(),
    )
    got = rows(rankings.top_artists_per_genre(t), "artist_name", "artist_rank")
    assert got == [("artist1", 1), ("artist2", 2), ("artist3", 2)]


def test_track_without_album_counts_only_where_artist_is_optional(spark):
    t = tables(
        spark,
        artist=[(1, "Known")],
        album=[album(1, "Album", 1)],
        track=[track(1, "with album", album_id=1, genre_id=1), track(2, "no album", genre_id=1)],
        invoice_line=[line(1, 1, 1, 1), line(2, 1, 2, 2)],
        genre=default_genres(),
    )
    products = {r["track_name"]: r["artist_name"] for r in views.product_sales(t).collect()}
    assert products == {"with album": "Known", "no album": None}
    assert [r["track_name"] for r in best_sellers.top_tracks(t).collect()] == ["no album", "with album"]
    assert rows(best_sellers.top_albums(t), "album_id", "revenue") == [(1, 1.0)]
    assert rows(best_sellers.top_artists(t), "artist_id", "revenue") == [(1, 1.0)]


def test_genre_share_uses_all_line_revenue(spark):
    t = tables(
        spark,
        track=[track(1, "a", genre_id=1), track(2, "b")],
        invoice_line=[line(1, 1, 1, 75), line(2, 1, 2, 25)],
        invoice=[invoice(1, 1, ts(2020, 1))],
        store_customer=[customer(1, "Chile")],
        genre=default_genres(),
    )
    assert rows(best_sellers.revenue_by_genre(t), "genre", "revenue_share_percent") == [("Rock", 75.0)]
    recon = rankings.revenue_reconciliation(t).first()
    assert (recon["by_product"], recon["by_genre"]) == (100.0, 75.0)


def test_null_country_can_lead_and_then_matches_nothing(spark):
    countries = [None, "USA", "Canada", "Chile"]
    revenue = [40, 30, 20, 10]
    t = tables(
        spark,
        store_customer=[customer(i + 1, c) for i, c in enumerate(countries)],
        invoice=[invoice(i + 1, i + 1, ts(2020, 1)) for i in range(4)],
        invoice_line=[line(i + 1, i + 1, 1, r) for i, r in enumerate(revenue)],
        track=[track(1, "a", genre_id=1)],
        genre=default_genres(),
    )
    top = rows(geography.top_genres_in_top_countries(t), "country", "genre_rank")
    assert top == [("Canada", 1), ("USA", 1)]
    regions = dict(rows(geography.revenue_by_region(t), "region", "revenue"))
    assert regions == {"Unmapped": 40.0, "North America": 50.0, "South America": 10.0}


def test_one_month_year_is_best_and_worst(spark):
    t = tables(spark, invoice=[invoice(1, 1, ts(2021, 3))], invoice_line=[line(1, 1, 1, 4)])
    got = rows(time_series.best_and_worst_months(t), "year", "year_month", "label")
    assert got == [(2021, "2021-03", "best month"), (2021, "2021-03", "worst month")]


def test_namesake_artists(spark):
    t = tables(
        spark,
        artist=[(1, "Same"), (2, "Same")],
        album=[album(1, "x", 1), album(2, "y", 2)],
        track=[track(1, "a", album_id=1, genre_id=1), track(2, "b", album_id=2, genre_id=1)],
        invoice_line=[line(1, 1, 1, 3), line(2, 1, 2, 4)],
        genre=default_genres(),
    )
    assert len(best_sellers.top_artists(t).collect()) == 2
    assert rows(rankings.top_artists_per_genre(t), "artist_name", "revenue") == [("Same", 7.0)]
    assert rows(rankings.artist_abc_classes(t), "class", "n_artists") == [("C", 1)]


def _abc(spark, revenues):
    t = tables(
        spark,
        store_customer=[customer(i + 1, "Chile") for i in range(len(revenues))],
        invoice=[invoice(i + 1, i + 1, ts(2020, 1)) for i in range(len(revenues))],
        invoice_line=[line(i + 1, i + 1, 1, r) for i, r in enumerate(revenues)],
    )
    return rows(rankings.customer_abc_classes(t), "class", "n_customers", "class_revenue")


def test_abc_boundaries_are_inclusive(spark):
    assert _abc(spark, [50, 30, 20]) == [("A", 1, 50.0), ("B", 1, 30.0), ("C", 1, 20.0)]


def test_albums_and_tracks_reach_all_abc_classes(spark):
    # Four tracks earn 50, 15, 15 and 20; the second and third are on one album.
    t = tables(
        spark, artist=[(1, "Ana")], album=[album(i, f"a{i}", 1) for i in (1, 2, 3)],
        track=[track(1, "a", 1), track(2, "b", 2), track(3, "c", 2), track(4, "d", 3)],
        invoice_line=[line(1, 1, 1, 50), line(2, 1, 2, 15), line(3, 1, 3, 7.5, 2), line(4, 1, 4, 20)],
    )
    albums = rows(rankings.album_abc_classes(t), "class", "n_albums", "class_revenue")
    assert albums == [("A", 1, 50.0), ("B", 1, 30.0), ("C", 1, 20.0)]
    tracks = rows(rankings.track_abc_classes(t), "track_id", "revenue", "cumulative_share_percent", "class")
    assert sorted(tracks) == [(1, 50.0, 50.0, "A"), (2, 15.0, 85.0, "C"), (3, 15.0, 100.0, "C"), (4, 20.0, 70.0, "B")]


def test_abc_with_a_giant(spark):
    assert _abc(spark, [90, 10]) == [("C", 2, 100.0)]


def test_abc_zero_total_is_all_c(spark):
    assert _abc(spark, [0, 0]) == [("C", 2, 0.0)]


def test_duplicate_track_names_count_names(spark):
    t = tables(spark, track=[track(1, "same"), track(2, "same"), track(3, "same"), track(4, "Same ")])
    assert profiling.join_safety_checks(t).first()["duplicate_track_names"] == 1


def test_never_sold_lists_null_genre_first(spark):
    t = tables(
        spark,
        track=[track(1, "b", genre_id=1), track(2, "a"), track(3, "sold", genre_id=1)],
        invoice_line=[line(1, 1, 3, 1)],
        genre=default_genres(),
    )
    assert rows(best_sellers.never_sold_tracks(t), "track_id", "genre") == [(2, None), (1, "Rock")]


def test_empty_sales(spark):
    t = tables(spark)
    assert rows(profiling.sales_date_range(t), "total_invoices", "first_invoice", "last_invoice") == [(0, None, None)]
    assert rows(profiling.line_vs_invoice_revenue(t), "line_revenue", "invoice_revenue") == [(None, None)]
    assert views.monthly_sales(t).count() == 0
    assert rankings.customer_abc_classes(t).count() == 0


def test_null_prices_add_nothing_and_all_null_is_null(spark):
    t = tables(
        spark,
        track=[track(1, "a"), track(2, "b")],
        invoice_line=[line(1, 1, 1, None), line(2, 1, 2, None), line(3, 2, 2, 2)],
    )
    got = dict(rows(views.product_sales(t), "track_name", "revenue"))
    assert got == {"a": None, "b": 2.0}


def test_media_type_report(spark):
    t = tables(
        spark,
        track=[track(1, "a", media_type_id=1), track(2, "v", media_type_id=3)],
        invoice_line=[line(1, 1, 1, 1), line(2, 1, 2, 2, 3)],
        media_type=default_media(),
    )
    got = rows(best_sellers.revenue_by_media_type(t), "media_type", "units_sold", "revenue")
    assert got == [("Protected MPEG-4 video file", 3, 6.0), ("MPEG audio file", 1, 1.0)]


def test_variant_country_spellings_stay_apart(spark):
    t = tables(
        spark,
        store_customer=[customer(1, "USA"), customer(2, "usa"), customer(3, "USA ")],
        invoice=[invoice(i, i, ts(2020, 1)) for i in (1, 2, 3)],
        invoice_line=[line(i, i, 1, i) for i in (1, 2, 3)],
    )
    assert sorted(rows(views.sales_by_country(t), "country")) == [("USA",), ("USA ",), ("usa",)]
    regions = dict(rows(geography.revenue_by_region(t), "region", "revenue"))
    assert regions == {"North America": 1.0, "Unmapped": 5.0}


def test_rollups_agree_on_clean_data(spark):
    # Made-up store where every reference exists and every track has a genre.
    t = tables(
        spark,
        store_customer=[customer(1, "Chile"), customer(2, "India")],
        invoice=[invoice(1, 1, ts(2020, 1), 3), invoice(2, 2, ts(2020, 2), 4.5)],
        invoice_line=[line(1, 1, 1, 1, 3), line(2, 2, 2, 1.5, 3)],
        track=[track(1, "a", genre_id=1), track(2, "b", genre_id=2)],
        genre=default_genres(),
    )
    row = rankings.revenue_reconciliation(t).first()
    assert row["invoice_total"] == row["by_country"] == row["by_month"] == row["by_product"] == row["by_genre"] == 7.5
