"""A store small enough to work out every report by hand. All names and figures are made up.

Lines (invoice, track, price x quantity):  the customers and months of their invoices:
  invoice 1: track 1, 1.00 x 2; track 2, 2.00 x 1      customer 1 (Norway), January 2020
  invoice 2: track 3, 3.00 x 1; track 2, null x 1      customer 2 (Norway), February 2020
  invoice 3: track 2, 2.50 x 2, loaded twice;          customer 1 (Norway), February 2021
             track 88, 4.00 x 1
  invoice 4: track 4, 1.00 x 1                         customer 3 (no country), February 2021
  invoice 5: track 1, 1.00 x 1                         customer 99 (missing), March 2021
  invoice 6: no lines                                  customer 1 (Norway), April 2021
  invoice 77 (missing): track 1, 1.00 x 3

Revenue of all lines: 2 + 2 + 3 + 5 + 5 + 4 + 1 + 1 + 3 = 26.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from salescope.sources.tables import SalesTables
from tests.builders import album, customer, default_genres, default_media, employee, invoice, line, tables, track, ts


def small_store(spark: SparkSession) -> SalesTables:
    twice = line(5, 3, 2, 2.50, 2)
    return tables(
        spark,
        genre=default_genres(),
        media_type=default_media(),
        artist=[(1, "Ana"), (2, "Bo"), (3, None)],
        album=[album(10, "First", 1), album(11, "Second", 2), album(12, "Lost", 99)],
        track=[
            track(1, "Song A", 10, 1, 1, 1.00), track(2, "Song B", 11, 1, 1, 2.00), track(3, "Song C", 11, 2, 3, 3.00),
            track(4, "Song D", None, None, 1, 1.00), track(5, "Song A", 12, 2, 1, 1.00),
        ],
        employee=[employee(3, "Sam", "Ray")],
        store_customer=[customer(1, "Norway", 3), customer(2, "Norway", 3), customer(3, None), customer(4, "Kenya", 3)],
        invoice=[
            invoice(1, 1, ts(2020, 1), 4), invoice(2, 2, ts(2020, 2), 3), invoice(3, 1, ts(2021, 2), 10),
            invoice(4, 3, ts(2021, 2), 1), invoice(5, 99, ts(2021, 3), 1), invoice(6, 1, ts(2021, 4), 0),
        ],
        invoice_line=[
            line(1, 1, 1, 1.00, 2), line(2, 1, 2, 2.00), line(3, 2, 3, 3.00), line(4, 2, 2, None), twice, twice,
            line(6, 3, 88, 4.00), line(7, 4, 4, 1.00), line(8, 5, 1, 1.00), line(9, 77, 1, 1.00, 3),
        ],
    )
