"""Global row numbers without a single task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.storage import written

#: monotonically_increasing_id() keeps the partition above this bit and the row's place below it.
PLACE_BITS = 33


def numbered(rows: DataFrame, order: Sequence[Column]) -> tuple[DataFrame, int]:
    """``rows`` with a column ``_number`` that counts them from 0 in the given order, and their number.

    Rows are range-sorted and written once; a number is the row's place in its partition plus the
    rows of all partitions before. Rows equal in ``order`` may lie on several partitions, so a
    value that a third of all rows share is no bottleneck; their order among each other is open.
    The sort reads ``rows`` twice (once to find the ranges): pass a written table if that is costly.
    """
    by = [*order, F.col("_number")]
    spread = rows.withColumn("_number", F.monotonically_increasing_id())
    placed = spread.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_number", F.monotonically_increasing_id())
    ordered = written(placed, "numbered").withColumn("_part", F.shiftright("_number", PLACE_BITS))
    counts = sorted((r["_part"], r["count"]) for r in ordered.groupBy("_part").count().collect())  # one row per partition
    starts = np.cumsum([0, *(n for _, n in counts)]).tolist()
    offsets = rows.sparkSession.createDataFrame(
        [(part, start) for (part, _), start in zip(counts, starts, strict=False)], "_part bigint, _start bigint"
    )
    number = F.col("_start") + F.col("_number").bitwiseAND((1 << PLACE_BITS) - 1)
    return ordered.join(F.broadcast(offsets), "_part").withColumn("_number", number).drop("_part", "_start"), starts[-1]
