"""Deals a corpus into shards by a reproducible shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.arrays import mix
from salescope.llm.numbering import numbered

ROUNDS = 6


def shuffled(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Where a permutation of 0 to ``total - 1``, chosen by ``seed``, puts each of ``numbers``.

    A Feistel network permutes all numbers of an even bit length. Whatever lands at ``total`` or
    beyond is sent through it again until it lands below (cycle walking)."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for key in keys:
            left, right = right, left ^ (mix(right + key) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] >= np.uint64(total)]
    return out.astype(np.int64)


def assign_shards(rows: DataFrame, order: Sequence[str], shards: int = 16, seed: int = 1) -> DataFrame:
    """Gives every row a ``shard`` and, in it, a ``slot`` counted from 0 without gaps.

    Rows are numbered globally in the order of the columns ``order``; a permutation of the numbers
    then deals them out, so shards differ by one row at most, and anyone who knows a row's number,
    the total and the seed can compute its place (``shuffled``). The result depends on the rows
    alone, not on their partitions, if ``order`` tells all different rows apart. Rows equal in it
    may lie on several partitions. Nulls sort first. Columns named ``shard`` or ``slot`` are
    replaced; an empty table stays empty.
    """
    ordered, total = numbered(rows.drop("shard", "slot"), [F.col(c) for c in order])

    @F.pandas_udf("bigint")
    def position(number: pd.Series) -> pd.Series:
        return pd.Series(shuffled(number.to_numpy(), total, seed))

    return (
        ordered.withColumn("_position", position("_number"))
        .withColumns({"shard": (F.col("_position") % shards).cast("int"), "slot": F.floor(F.col("_position") / shards)})
        .drop("_number", "_position")
    )


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 1) -> DataFrame:
    """Places all documents into ``shards`` shards with equal row counts (at most one apart).

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``law`` ("rows"), ``shard``,
    ``slot`` and ``grown_shard`` (always null: under this law another shard count moves any row).
    A null text counts as empty. Only ids, sizes and checksums are sorted, never texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    placed = assign_shards(sized, ["doc_id", "text_crc32", "size"], shards, seed)
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))
