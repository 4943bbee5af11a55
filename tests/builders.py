"""Small store tables built row by row for edge-case tests.

All names, prices and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from salescope.sources.tables import TABLE_NAMES, TABLE_SCHEMAS, SalesTables


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def ts(y: int, m: int, d: int = 1) -> dt.datetime:
    return dt.datetime(y, m, d, 12, 0, 0)


def line(line_id, invoice_id, track_id, price, qty=1):
    return (line_id, invoice_id, track_id, None if price is None else D(price), qty)


def invoice(invoice_id, customer_id, when, total=0):
    return (invoice_id, customer_id, when, None, None, None, None, None, D(total))


def customer(customer_id, country, rep=None, first="Ann", last="Lee"):
    return (customer_id, first, last, None, "1 Main St", "Town", None, country, None, None, None,
            f"c{customer_id}@example.test", rep)


def track(track_id, name, album_id=None, genre_id=None, media_type_id=1, price=0.99):
    return (track_id, name, album_id, media_type_id, genre_id, None, 1000, 1000, D(price))


def album(album_id, title, artist_id):
    return (album_id, title, artist_id)


def employee(employee_id, first="Sam", last="Ray"):
    return (employee_id, last, first, "Sales Support Agent", None, ts(1980, 1), ts(2010, 1), "City", "Country",
            f"e{employee_id}@example.test")


def tables(spark: SparkSession, **rows) -> SalesTables:
    """A ``SalesTables`` from lists of row tuples; tables not given are empty."""
    return SalesTables(**{
        name: spark.createDataFrame(rows.get(name, []), TABLE_SCHEMAS[name]) for name in TABLE_NAMES
    })


def default_genres():
    return [(1, "Rock"), (2, "Jazz"), (3, "Blues")]


def default_media():
    return [(1, "MPEG audio file"), (3, "Protected MPEG-4 video file")]
