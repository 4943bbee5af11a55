"""Generic data-quality measurements: row counts, null counts, dangling references, repeats.

Each measurement is one aggregation pass per table. Dangling references are counted by first
grouping the child's keys (map-side, so a hot key becomes one row) and anti-joining those keys
against the parent's distinct keys; no child row is shuffled individually.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, label: str, label_col: str = "table_name") -> DataFrame:
    """One row: ``label`` and the number of rows of ``df`` (repeats included)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias(label_col), "row_count")


def column_null_counts(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``: table_name, column_name, null_count, row_count.

    All columns are counted in a single aggregation, then unpivoted.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(F.count(F.lit(1)).alias("row_count"), *aggs)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ])
    return wide.select(F.lit(table).alias("table_name"), F.inline(pairs), "row_count").select(
        "table_name", "column_name", "null_count", "row_count"
    )


def orphan_counts(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    """One row: relation, orphan_rows (child rows whose non-null key has no parent) and
    orphan_keys (distinct such keys). Null keys are not orphans."""
    keys = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    parents = parent.select(F.col(parent_key).alias("_k")).distinct()
    missing = keys.join(parents, "_k", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "orphan_rows", "orphan_keys")


def duplicate_counts(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row: table_name, row_count, distinct_keys, repeated_keys and exact_repeat_rows.

    Whole rows are compared with nulls equal, as ``GROUP BY`` does. The table is read once: equal rows
    are counted first, then the rows of each key.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(key).agg(F.sum("_copies").alias("_n"), F.sum(F.col("_copies") - 1).alias("_repeats"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count_if(F.col(key).isNotNull()).alias("distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum("_repeats"), F.lit(0)).cast("bigint").alias("exact_repeat_rows"),
    ).select(F.lit(table).alias("table_name"), "*")


#: Rows that one task compares with each other; at about 100 bytes each they fit into any task's memory.
ROWS_PER_TASK = 500_000


def tasks_for(rows: int) -> int:
    """How many tasks to deal ``rows`` rows out to, so that a task's share stays the same as tables grow."""
    return max(1, -(-rows // ROWS_PER_TASK))


def without_copies(df: DataFrame, key: str, tasks: int) -> DataFrame:
    """One row of ``df`` per ``key``, whose rows are copies.

    Rows are dealt out to ``tasks`` tasks before they are compared. Comparing them where they are read as well
    would take memory for every row of a file and find next to no copies."""
    return df.repartition(tasks, key).dropDuplicates([key])


def sums_without_copies(df: DataFrame, owner: Sequence[str], key: str, values: Sequence[str], tasks: int) -> DataFrame:
    """The sums of ``values`` per ``owner``, counting rows with equal ``key``, which are copies, once.

    Each owner's rows are dealt out in shares by ``key`` and summed there first, so an owner of very many
    rows is no task's burden."""
    sums = [F.sum(value).alias(value) for value in values]
    shares = df.withColumn("_share", F.pmod(F.xxhash64(key), F.lit(tasks))).repartition(tasks, *owner, "_share")
    per_share = shares.dropDuplicates([*owner, "_share", key]).groupBy(*owner, "_share").agg(*sums)
    return per_share.repartition(tasks, *owner).groupBy(*owner).agg(*sums)


def reconcile(totals: dict[str, DataFrame]) -> DataFrame:
    """One row holding several one-row totals side by side, named by the keys of ``totals``.

    Each input is a single-column, single-row aggregate; they are joined by cross joins of
    one-row relations, so the result is reported, never asserted equal.
    """
    names = list(totals)
    out = totals[names[0]].select(F.col(totals[names[0]].columns[0]).alias(names[0]))
    for name in names[1:]:
        out = out.crossJoin(totals[name].select(F.col(totals[name].columns[0]).alias(name)))
    return out


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
