"""salescope: sales analytics for a digital music store, written as Spark DataFrame jobs.

The package has four layers:

* ``sources``   - loading the nine store tables with declared schemas, and the CSV report sink.
* ``functions`` - column expressions shared by every report (revenue, exact rounding, regions).
* ``operators`` - reusable relational building blocks (top-k, top-n per group, running sums,
  ABC classification, data-quality counts, sketches, skew-aware joins).
* ``plans``     - the reports themselves, one module per topic, each a function of ``SalesTables``.
* ``streaming`` - continuously maintained views and the batch upsert of monthly sales.

``salescope.jobs`` binds every report to a ``(spark, location)`` entry point.
"""

from salescope.sources.tables import SalesTables, load_tables

__all__ = ["SalesTables", "load_tables"]
