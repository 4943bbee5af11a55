"""Exact running sums over a global order, and ABC classification on top of them.

A running sum over *every* customer, track, album or artist cannot use ``Window.orderBy`` alone:
that moves all rows into one task. Instead:

1. Range-partition the rows by the ordering; Spark samples the boundaries, and because the
   ordering ends on a unique key, even a value shared by a third of all rows is spread evenly.
2. Tag each row with its slice (partition) number and checkpoint the result, so that all later steps
   see one layout, also after an executor is lost or the source files change.
3. Sum each slice. Prefix-summing the slice totals gives each slice's offset; that table has one
   row per slice, so broadcasting it is bounded by the partition count, not the data.
4. A window partitioned by slice adds the running sum inside the slice to the slice offset.

ABC classes then compare ``100 * running <= bound * total`` in exact decimals, so no division
or rounding can move a row across a class boundary.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SLICE = "_slice"


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, from ``spark.checkpoint.dir``.

    On a cluster it must be configured (a machine-local default would not survive losing an
    executor) and its absence is an error. A local-mode session runs on one machine, so there a
    new temporary folder is used when none is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="salescope-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors can reach"
        )
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the session's checkpoint folder.

    Unlike a persisted table it is never mistaken for the current content of its source files: Spark
    reuses persisted tables for every later query over the same path."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def with_global_running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    running: str = "running",
    total: str | None = "total",
    slices: int | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` in ``order`` (ending on a unique key) over all rows.

    Optionally adds the grand ``total`` of ``value`` to every row. Null values add nothing; the
    running sum is null only while every value so far is null.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = stored(df.repartitionByRange(n, *order).withColumn(_SLICE, F.spark_partition_id()))

    slice_sums = laid.groupBy(_SLICE).agg(F.sum(value).alias("_slice_sum"))
    before = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_sums.select(_SLICE, F.sum("_slice_sum").over(before).alias("_offset"))

    inside = Window.partitionBy(_SLICE).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = (
        laid.withColumn("_within", F.sum(value).over(inside))
        .join(F.broadcast(offsets), _SLICE)
        .withColumn(
            running,
            F.when(F.col("_within").isNull() & F.col("_offset").isNull(), F.lit(None)).otherwise(
                F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_offset"), F.lit(0))
            ),
        )
    )
    if total:
        grand = slice_sums.agg(F.sum("_slice_sum").alias(total))
        out = out.crossJoin(F.broadcast(grand))
    return out.drop(_SLICE, "_within", "_offset")


def abc_class(running: str = "running", total: str = "total", a: int = 50, b: int = 80) -> Column:
    """'A' while the cumulative share is <= a percent, 'B' while <= b, else 'C'.

    Bounds are inclusive and the share includes the current row, so the row that crosses ``a``
    is already B (or C). A zero or null total puts every row in C.
    """
    r, t = F.col(running) * F.lit(100), F.col(total)
    return (
        F.when(t.isNull() | (t == 0), F.lit("C"))
        .when(r <= t * F.lit(a), F.lit("A"))
        .when(r <= t * F.lit(b), F.lit("B"))
        .otherwise(F.lit("C"))
    )


def abc_classified(df: DataFrame, order: Sequence[Column], value: str, a: int = 50, b: int = 80) -> DataFrame:
    """Every row of ``df`` with ``running``, ``total`` and its ABC ``class``."""
    ranked = with_global_running_sum(df, order, value)
    return ranked.withColumn("class", abc_class("running", "total", a, b))


def abc_summary(df: DataFrame, order: Sequence[Column], value: str, count_name: str,
                a: int = 50, b: int = 80) -> DataFrame:
    """One row per non-empty class: class, number of rows (``count_name``), exact class revenue."""
    classified = abc_classified(df, order, value, a, b)
    return (
        classified.groupBy("class")
        .agg(F.count(F.lit(1)).alias(count_name), F.sum(value).alias("class_revenue"))
        .orderBy("class")
    )
