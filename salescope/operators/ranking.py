"""Top-k and top-n-per-group.

``top_k`` is an ordered limit: Spark plans it as ``TakeOrderedAndProject``, where every task keeps
its own k best rows and only k rows per task reach the final merge. Rank columns are then computed
on those k rows alone, which is exact: a row's rank depends only on rows that sort before it, and
those are all inside the top k.

``top_n_per_group`` filters a ranking window. Spark inserts a ``WindowGroupLimit`` before the
shuffle, so each task forwards at most n rows per group and a hot group cannot overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (which must end on a unique key)."""
    return df.orderBy(*order).limit(k)


def with_ranks(df: DataFrame, ranks: dict[str, tuple[str, Sequence[Column]]]) -> DataFrame:
    """Add rank columns over the whole of a small ``df`` (such as a top-k result).

    ``ranks`` maps an output name to (ranking function name, ordering).
    """
    for name, (kind, order) in ranks.items():
        df = df.withColumn(name, _RANKERS[kind]().over(Window.orderBy(*order)).cast("bigint"))
    return df


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    method: str = "row_number",
) -> DataFrame:
    """Rows ranked ``<= n`` within each group.

    ``method='row_number'`` keeps exactly n rows per group (``order`` must then end on a unique
    key); ``'rank'`` and ``'dense_rank'`` keep every row tied at the cut.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, _RANKERS[method]().over(w))
    return ranked.where(F.col(rank_col) <= n).withColumn(rank_col, F.col(rank_col).cast("bigint"))
