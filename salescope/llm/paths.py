"""Runs of equal tokens that texts share, found through anchors.

The windows of a corpus (all runs of so many tokens) are the edges of a de Bruijn graph. Neighbours
that share an anchor, their smallest short-gram hash, leave the scan as one path; single windows are
only listed where paths with one anchor differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from salescope.llm.arrays import BYTE_CODES, SpanHash, anchored_paths, find_words, text_bytes, text_slices

GRAM_BASE, SPAN_BASE = 0xD6E8FEB86659FD93, 0xA0761D6478BD642F
PATHS = "doc bigint, text_key bigint, start int, edges int, anchor bigint, content bigint"
WINDOWS = "doc bigint, text_key bigint, start int, a bigint, b bigint"
#: Codes of all tokens of some texts, and where each text starts among them, plus the end.
Tokens = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    starts, ends, first_word = find_words(data, offsets)
    return SpanHash(BYTE_CODES[data]).spans(starts, ends), first_word


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    return BYTE_CODES[data], offsets


def find_paths(tokens: Tokens, window: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over ``doc``, ``text_key`` and ``text``: every path as a row of ``PATHS``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            codes, first_token = tokens(batch.column("text"))
            text = np.repeat(np.arange(len(batch)), np.diff(first_token))
            starts = np.flatnonzero(text[: max(len(text) - window + 1, 0)] == text[window - 1 :])
            if not len(starts):
                continue
            grams = SpanHash(codes, GRAM_BASE).windows(gram)
            start, edges, anchor = anchored_paths(grams, window - gram + 1, starts, text[starts])
            content = SpanHash(codes, SPAN_BASE).spans(start, start + edges + window - 1)
            row = pa.array(text[start])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(row),
                    batch.column("text_key").take(row),
                    pa.array((start - first_token[text[start]]).astype(np.int32)),
                    pa.array(edges.astype(np.int32)),
                    pa.array(anchor.view(np.int64)),
                    pa.array(content.view(np.int64)),
                ],
                names=["doc", "text_key", "start", "edges", "anchor", "content"],
            )

    return find


def open_paths(tokens: Tokens, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over texts with some of their ``paths``: every window in these as a row of
    ``WINDOWS``, with a 128-bit key. A column ``start`` tells where each text starts in its document."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            codes, first_token = tokens(batch.column("text"))
            paths = batch.column("paths")
            row = np.repeat(np.arange(len(batch)), np.diff(paths.offsets.to_numpy()))
            start, edges = (paths.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
            row, first = np.repeat(row, edges), np.repeat(start, edges)
            start = first + np.arange(len(first)) - np.repeat(np.cumsum(edges) - edges, edges)
            at = start + first_token[row]
            keys = [SpanHash(codes, base).spans(at, at + window).view(np.int64) for base in (GRAM_BASE, SPAN_BASE)]
            if "start" in batch.schema.names:
                start += batch.column("start").to_numpy()[row]
            row = pa.array(row)
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc").take(row),
                "text_key": batch.column("text_key").take(row),
                "start": pa.array(start.astype(np.int32)),
                "a": pa.array(keys[0]),
                "b": pa.array(keys[1]),
            })

    return windows
