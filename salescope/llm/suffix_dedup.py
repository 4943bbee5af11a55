"""Removes long byte strings that occur earlier in the corpus, by sorting suffixes.

Only suffixes that can have a twin are sorted. Strings of 100 bytes that share an anchor (their
smallest 20-byte hash) leave the scan as one path; paths whose anchor is unique are done. Equal paths
settle among each other, and the text around the remaining ones is sorted suffix by suffix: by a
multikey quicksort on the first bytes, then, where many suffixes share a long prefix, by blind tries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.arrays import text_bytes, text_slices
from salescope.llm.paths import PATHS, WINDOWS, characters, find_paths, open_paths
from salescope.llm.storage import written

WINDOW = 100
GRAM = 20
#: Bytes that the quicksort compares, eight at a time, before the tries take over.
SHALLOW = 32
#: An anchor with more different paths is compared by hashes, which needs no task to hold them all.
MAX_VARIANTS = 2000


def _split(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by group and key, and the new group of each entry in that order."""
    order = np.lexsort((key, group))
    group, key = group[order], key[order]
    return order, np.cumsum((np.diff(group, prepend=group[:1]) != 0) | (np.diff(key, prepend=key[:1]) != 0))


def _shared(group: np.ndarray) -> np.ndarray:
    """Entries of a sorted list whose group has another member."""
    same, shared = group[1:] == group[:-1], np.zeros(len(group), bool)
    shared[1:] |= same
    shared[:-1] |= same
    return shared


def equal_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts the ``WINDOW``-byte suffixes of ``data`` at the positions ``at`` within their groups.

    Returns the suffixes (as indices into ``at``) that equal another one of their group, and for each
    the first index of its set of equals. Suffixes leave the sort once nothing shares their prefix."""
    index = np.arange(len(at))
    rows = sliding_window_view(data, 8)
    for depth in range(0, SHALLOW, 8):  # multikey quicksort: split by the next eight bytes, keep the ties
        key = np.ascontiguousarray(rows[at[index] + depth]).view(">u8").ravel().astype(np.uint64)
        order, group = _split(group, key)
        tied = _shared(group)
        index, group = index[order][tied], group[tied]
    # Blind tries, one per group and all at once: the members of a node are compared with its first one
    # only; they branch by the byte at the first position where any of them differs.
    found, leaders = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    rows = sliding_window_view(data, WINDOW - SHALLOW)
    while len(index):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        node = np.repeat(np.arange(len(first)), np.diff(first, append=len(group)))
        tails = rows[at[index] + SHALLOW]
        differs = tails != tails[first][node]
        branch = np.where(differs.any(1), differs.argmax(1), WINDOW)
        branch = np.minimum.reduceat(branch, first)[node]
        leaf = branch == WINDOW
        found.append(index[leaf])
        leaders.append(np.minimum.reduceat(index, first)[node][leaf])
        inner = np.flatnonzero(~leaf)
        order, split = _split(group[inner], tails[inner, branch[inner]])
        tied = _shared(split)
        index, group = index[inner][order][tied], split[tied]
    return np.concatenate(found), np.concatenate(leaders)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes under each of the paths that a text is given with."""
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        paths = batch.column("paths")
        text = np.repeat(np.arange(len(batch)), np.diff(paths.offsets.to_numpy()))
        start, edges, anchor, variants = (paths.flatten().field(i) for i in range(4))
        low = start.to_numpy() + offsets[text]
        high = low + edges.to_numpy() + WINDOW - 1
        raw, row = data.tobytes(), pa.array(text)
        yield pa.RecordBatch.from_pydict({
            "anchor": anchor,
            "variants": variants,
            "doc": batch.column("doc").take(row),
            "text_key": batch.column("text_key").take(row),
            "start": start,
            "text": pa.array([raw[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)], pa.binary()),
        })


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts batches that are sorted by anchor so that no anchor lies in two of them."""
    waiting: list[pa.RecordBatch] = []
    for batch in text_slices(batches):
        anchor = batch.column("anchor").to_numpy()
        change = np.flatnonzero(np.diff(anchor))
        if waiting and waiting[-1].column("anchor")[-1].as_py() != anchor[0]:
            yield pa.concat_batches(waiting)
            waiting = []
        if len(change):
            yield pa.concat_batches([*waiting, batch.slice(0, change[-1] + 1)])
            waiting = []
        waiting.append(batch.slice(change[-1] + 1 if len(change) else 0))
    if waiting:
        yield pa.concat_batches(waiting)


def _sort_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts the suffixes of the pieces of each anchor; gives all but the first of equal ones, as spans."""
    for batch in _whole_groups(batches):
        data, offsets = text_bytes(batch.column("text"))
        count = np.diff(offsets) - WINDOW + 1
        piece = np.repeat(np.arange(len(batch)), count)
        shift = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        anchor = np.cumsum(np.diff(batch.column("anchor").to_numpy(), prepend=0) != 0)
        equal, leader = equal_suffixes(data, offsets[piece] + shift, anchor[piece])
        later = np.sort(equal[equal > leader])
        first = np.flatnonzero((np.diff(later, prepend=-2) != 1) | (np.diff(piece[later], prepend=-1) != 0))
        row = pa.array(piece[later[first]])
        yield pa.RecordBatch.from_pydict({
            "doc": batch.column("doc").take(row),
            "text_key": batch.column("text_key").take(row),
            "start": pc.add(batch.column("start").take(row), pa.array(shift[later[first]].astype(np.int32))),
            "length": pa.array((np.diff(first, append=len(later)) + WINDOW - 1).astype(np.int32)),
        })


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes the given ranges of bytes from each text."""
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        spans = batch.column("spans")
        text = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy()))
        start, length = (spans.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, offsets[text] + start, 1)
        np.add.at(change, offsets[text] + start + length, -1)
        gone = np.cumsum(change)[:-1] > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[edges] = gone[edges]
        removed, runs = (np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]) for flags in (gone, begins))
        raw, left = data[~gone].tobytes(), np.concatenate([[0], np.cumsum(~gone)])[offsets].tolist()
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_bytes": pa.array(np.diff(offsets)),
            "n_removed": pa.array(removed),
            "n_spans": pa.array(runs),
            "kept": pa.array([raw[a:b] for a, b in zip(left, left[1:], strict=False)], pa.binary()),
        })


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Removes every byte covered by a 100-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further in front in the same one. Overlaps
    count, no string reaches across documents, and all are judged on the texts as given. Returns per
    row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the other bytes (binary, as a cut may fall inside a character). Ids are integers; a null
    id counts as smallest; a null text is empty. Rows equal in id and text are one document given
    twice and get the same result. Other columns are not read.
    """
    least = F.lit(-(2**63)).cast("bigint")
    doc = F.coalesce(F.col("doc_id").cast("bigint"), least).alias("doc")
    texts = docs.select("doc_id", doc, F.xxhash64("text").alias("text_key"), "text")
    key = ["doc", "text_key"]
    # The scan runs twice, which is cheaper than keeping the paths of all texts.
    paths = texts.select(*key, "text").mapInArrow(find_paths(characters, WINDOW, GRAM), PATHS)
    common = paths.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = written(paths.join(common, "anchor"), "shared_paths")

    place = F.struct(*key, "start")
    kinds = shared.groupBy("anchor", "content").agg(F.min(place).alias("first"))
    forks = shared.join(kinds, ["anchor", "content"])
    alike = forks.where(place > F.col("first")).select(*key, "start", (F.col("edges") + WINDOW - 1).alias("length"))
    variants = kinds.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    unlike = forks.where(place == F.col("first")).join(variants, "anchor")
    wanted = unlike.groupBy(*key).agg(F.collect_list(F.struct("start", "edges", "anchor", "variants")).alias("paths"))
    pieces = texts.join(wanted, key).select(*key, "text", "paths").mapInArrow(
        _pieces, "anchor bigint, variants bigint, doc bigint, text_key bigint, start int, text binary"
    )
    pieces = written(pieces, "pieces")

    grouped = pieces.where(F.col("variants") <= MAX_VARIANTS).repartition("anchor")
    grouped = grouped.sortWithinPartitions("anchor", *key, "start")
    sorted_out = grouped.mapInArrow(_sort_pieces, "doc bigint, text_key bigint, start int, length int")

    whole = F.array(F.struct(F.lit(0).alias("start"), (F.octet_length("text") - WINDOW + 1).alias("edges")))
    crowded = pieces.where(F.col("variants") > MAX_VARIANTS).select("doc", "text_key", "text", "start", whole.alias("paths"))
    windows = crowded.mapInArrow(open_paths(characters, WINDOW), WINDOWS)
    firsts = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(firsts, ["a", "b"]).where(place > F.col("first"))
    hashed = later.select(*key, "start", F.lit(WINDOW).alias("length"))

    found = alike.unionByName(sorted_out).unionByName(hashed)
    spans = written(found.groupBy(*key).agg(F.collect_set(F.struct("start", "length")).alias("spans")), "spans")
    none = F.array().cast("array<struct<start:int,length:int>>")
    met = texts.join(spans, key, "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return met.mapInArrow(_cut, f"doc_id {doc_id}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
