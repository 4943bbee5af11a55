"""Packs tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.arrays import text_slices
from salescope.llm.bpe import SLICE_BYTES, encoder
from salescope.llm.numbering import numbered
from salescope.llm.storage import written


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: one, or for more than ``capacity`` tokens one shorter piece (if
    the tokens don't divide evenly) and then full ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = encoder(vocabulary), end_id.to_bytes(4, "little")
        for batch in text_slices(batches, slice_bytes=SLICE_BYTES):
            rows: list[tuple[int, int, int, int, int, bytes]] = []
            for row, ids in enumerate(coder.encode([t or "" for t in batch.column("text").to_pylist()])):
                ids += end
                total = len(ids) // 4
                first = (total - 1) % capacity + 1
                for piece, start in enumerate([0, *range(first, total, capacity)]):
                    length = capacity if piece else first
                    part = ids[start * 4 : (start + length) * 4]
                    rows.append((row, piece, start, length, zlib.crc32(part), part))
            row, piece, start, length, check, part = zip(*rows, strict=True)
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start),
                "length": pa.array(length),
                "ids_crc32": pa.array(check, pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array(np.split(np.frombuffer(b"".join(part), "<i4"), np.cumsum(length)[:-1]))
            yield pa.RecordBatch.from_pydict(columns)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def match_gaps(pieces: Mapping[int, int], capacity: int) -> np.ndarray:
    """Best-fit placement of ``pieces[length]`` pieces of each length, longest first.

    Works on runs: pieces of one length, and sequences with one gap. Each round takes the longest
    pieces left and the successor of their length among the gaps (the smallest that holds them),
    pairs both runs off by rank, moves the filled sequences to their smaller gap and repeats; pieces
    without a successor open new sequences. Its work depends on ``capacity``, not on the corpus.

    Returns rows (first piece, first sequence, offset): from that piece on, in order of falling
    length, consecutive pieces go to consecutive sequences at that offset."""
    runs: dict[int, list[tuple[int, int]]] = {}  # sequences by gap: first sequence, count
    gaps: list[int] = []
    plan, placed, opened = [], 0, 0
    for length in sorted(pieces, reverse=True):
        left = pieces[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, count = runs[gap].pop()
            else:
                gap, first, count = capacity, opened, left
                # As many sequences as the pieces of this length fill on their own.
                count = -(-left // (capacity // length))
                opened += count
            used = min(count, left)
            plan.append((placed, first, capacity - gap))
            placed, left = placed + used, left - used
            if used < count:
                runs.setdefault(gap, []).append((first + used, count - used))
                if gap not in gaps:
                    insort(gaps, gap)
            if gap in runs and not runs[gap]:
                del runs[gap]
                gaps.remove(gap)
            if gap > length:
                if gap - length not in runs:
                    runs[gap - length] = []
                    insort(gaps, gap - length)
                runs[gap - length].append((first, used))
    return np.array(plan, np.int64).reshape(-1, 3)


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False
) -> DataFrame:
    """Packs every document, as tokens of a byte-level BPE vocabulary plus ``end_id``, into sequences of
    at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are cut. Pieces are range-sorted by length and matched
    to gaps by best fit (``match_gaps``). Returns per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (tokens of its document before it), ``length``, ``ids_crc32`` (over little-endian 32-bit ids),
    ``sequence_id`` and ``offset`` (its place there), and with ``with_ids`` the token ``ids``. A null or
    empty text is the end token alone; repeated rows are packed each; other columns are not read.
    """
    pieces = written(cut_documents(docs, vocabulary, capacity, end_id, with_ids), "pieces")
    ordered, _ = numbered(pieces, [F.col("length").desc(), F.col("doc_id"), F.col("piece")])
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = match_gaps(sizes, capacity)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(number: pd.Series) -> pd.DataFrame:
        run = plan[np.searchsorted(plan[:, 0], number, "right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 1] + number.to_numpy() - run[:, 0], "offset": run[:, 2]})

    return ordered.withColumn("_place", place("_number")).select(*pieces.columns, "_place.sequence_id", "_place.offset")
