"""Joins that stay balanced when one key holds a large share of the rows.

Invoice lines are heavily skewed on ``track_id`` (one hit track can hold a tenth of all lines),
and invoices on ``customer_id`` (a reseller). A plain shuffle join sends every row of a hot key to
one task. ``join_splitting_hot_keys`` gives the rows of such keys a salt, repeats only their
dimension rows once per salt, and joins both on key and salt: one join that reads each side once.

Reports that only need aggregates avoid the problem differently: they aggregate the fact by the
join key first (map-side partial aggregation), so each key reaches the join as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.sketches import hot_keys

_SALT = "_salt"


def join_splitting_hot_keys(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence[int] | None = None,
    fraction: float = 0.01,
) -> DataFrame:
    """``fact.join(dim, key, how)`` for ``how`` in inner, left, left_semi, left_anti.

    ``dim`` must have unique ``key`` values. ``hot`` lists the hot keys; when omitted they are found
    in a sample of ``fact`` (at most ``2 / fraction`` values). Rows of a hot key are spread over as many
    salts as there are shuffle partitions, by a hash of the whole row. Rows with a null key, which
    match nothing, are spread the same way.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if hot is None:
        hot = hot_keys(fact, key, fraction)
    salts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col(key).isin(*hot) if hot else F.lit(False)
    spread = F.pmod(F.xxhash64(*fact.columns), F.lit(salts)).cast("int")
    salted = fact.withColumn(_SALT, F.when(is_hot | F.col(key).isNull(), spread).otherwise(0))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return salted.join(dim.withColumn(_SALT, F.explode(copies)), [key, _SALT], how).drop(_SALT)


def left_join_skipping_nulls(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` where rows with a null key are spread over all tasks (they cannot match)."""
    return join_splitting_hot_keys(df, dim, key, "left", hot=())


def join_exploded(rows: DataFrame, other: DataFrame, keys: str | Sequence[str], how: str = "inner") -> DataFrame:
    """``rows.join(other, keys, how)`` where ``explode`` has made many rows of each row.

    Spark's estimate leaves the multiplication out, so it would broadcast tables that no driver can hold. Here both
    sides are sorted and merged."""
    return rows.hint("merge").join(other, keys, how)
