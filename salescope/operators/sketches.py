"""Small-memory summaries for very large inputs.

* ``hot_key_frame``: a cheap sampled set of the most frequent join keys, for skew-aware joins.
* ``heavy_hitters``: mergeable Misra-Gries counters. Each task summarises its partition with at
  most ``capacity`` counters (pandas inside the task, fed by Arrow batches); the summaries are then
  summed per key by an ordinary aggregation, so only ``capacity`` rows per task are shuffled,
  however many distinct keys the data holds. An estimate never exceeds the true count and falls
  short by at most N / (capacity + 1) (Agarwal et al., "Mergeable Summaries", PODS 2012).
* ``approx_distinct``: HyperLogLog sketches (``hll_sketch_agg``), merged map-side. In their exact
  coupon mode the sketches count small groups exactly.
* ``approx_quantiles``: Spark's ``percentile_approx`` (Greenwald-Khanna), rank error 1/accuracy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _misra_gries_partition(key: str, capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[key].value_counts(dropna=True)
            counters = counters.add(counts, fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({key: counters.index.astype("int64"), "est": counters.values.astype("int64")})

    return summarise


def heavy_hitters(df: DataFrame, key: str, capacity: int) -> DataFrame:
    """Misra-Gries estimates ``(key, est)`` for the frequent values of a bigint ``key``.

    Any value occurring more than N / (capacity + 1) times is present; ``est`` undercounts by at
    most N / (capacity + 1).
    """
    summaries = df.select(key).mapInPandas(
        _misra_gries_partition(key, capacity), f"{key} bigint, est bigint"
    )
    return summaries.groupBy(key).agg(F.sum("est").alias("est"))


def frequent_values(df: DataFrame, key: str, phi: float, eps: float) -> DataFrame:
    """Every value of ``key`` on at least ``phi`` of the rows, with its estimated row count.

    No value on fewer than ``(phi - eps)`` of the rows is returned, and each estimate is within
    ``eps * N`` of the true count. ``phi`` and ``eps`` are compared as exact decimal fractions.
    """
    capacity = math.ceil(1 / eps)
    bound = Fraction(str(phi)) - Fraction(str(eps))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    found = heavy_hitters(df, key, capacity).crossJoin(F.broadcast(total))
    keep = F.col("est") * F.lit(bound.denominator) >= F.col("_n") * F.lit(bound.numerator)
    return found.where(keep).select(key, F.col("est").alias("est"))


def hot_key_frame(df: DataFrame, key: str, fraction: float = 0.01, sample: float = 0.02, seed: int = 17) -> DataFrame:
    """A one-column DataFrame of the values of ``key`` that hold about ``fraction`` of the rows
    or more, as a lazy sub-plan (no job runs until the query that uses it does).

    It counts a Bernoulli sample of the key column (JVM-side, partially aggregated) and keeps the
    values whose sampled share is at least ``fraction / 2``. The counts add up to the sample size,
    so at most ``2 / fraction`` values qualify whatever the input size. The sample only steers load
    balance; joins that use the frame are exact whichever keys it holds.
    """
    sampled = df.select(key).where(F.col(key).isNotNull()).sample(fraction=sample, seed=seed)
    counts = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c").alias("_n"))
    share = F.col("_c") * F.lit(2) >= F.col("_n") * F.lit(fraction)
    return counts.crossJoin(F.broadcast(total)).where(share).select(key)


def hot_keys(df: DataFrame, key: str, fraction: float = 0.01, sample: float = 0.02, seed: int = 17) -> list[int]:
    """The values of ``hot_key_frame`` collected as a list (at most ``2 / fraction`` values)."""
    return sorted(r[0] for r in hot_key_frame(df, key, fraction, sample, seed).collect())


def approx_distinct(col: Column | str, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-null values, from a mergeable HyperLogLog sketch.

    ``lg_k=14`` gives a relative standard error of about 0.8%.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_quantiles(col: Column | str, probabilities: Sequence[float], accuracy: int = 1000) -> Column:
    """Approximate quantiles of ``col``; rank error at most 1 / ``accuracy`` of the row count."""
    return F.percentile_approx(col, list(probabilities), accuracy)
