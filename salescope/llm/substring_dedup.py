"""Removes long word sequences that a document shares with an earlier one.

The corpus is seen as a de Bruijn graph whose edges are all runs of 50 words. Neighbouring edges
that share an anchor (their smallest ten-word hash) form a path, and only paths leave the scan. An
anchor that always lies in the same path doesn't branch: the whole path is repeated. Where an anchor
has different paths the graph branches there, and only then are single edges compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.arrays import find_words, text_bytes, text_slices
from salescope.llm.paths import PATHS, WINDOWS, find_paths, open_paths, words
from salescope.llm.storage import written

WINDOW = 50
GRAM = 10


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes the given ranges of words from each text."""
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, first_word = find_words(data, offsets)
        change = np.zeros(len(starts) + 1, np.int64)
        spans = batch.column("spans")
        row = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy()))
        start, length = (spans.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
        np.add.at(change, first_word[row] + start, 1)
        np.add.at(change, first_word[row] + start + length, -1)
        kept = np.cumsum(change)[:-1] == 0
        raw, texts = data.tobytes(), []
        for a, b in zip(first_word, first_word[1:], strict=False):
            words = a + np.flatnonzero(kept[a:b])
            texts.append(b" ".join([raw[s:e] for s, e in zip(starts[words].tolist(), ends[words].tolist(), strict=True)]))
        left = np.diff(np.concatenate([[0], np.cumsum(kept)])[first_word])
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_words": pa.array(np.diff(first_word)),
            "n_removed": pa.array(np.diff(first_word) - left),
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
        })


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes every word that lies in a run of 50 words which also starts in a document with a smaller id.

    Words are separated by ASCII white space and compared unchanged; runs are judged on the texts as
    given. Returns per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that
    stay joined by single spaces. Ids are integers; a null id counts as smallest; a null text has no
    words. Rows with equal ids never remove each other's words. Other columns are not read.
    """
    least = F.lit(-(2**63)).cast("bigint")
    doc = F.coalesce(F.col("doc_id").cast("bigint"), least).alias("doc")
    texts = docs.select("doc_id", doc, F.xxhash64("text").alias("text_key"), "text")
    paths = written(texts.select("doc", "text_key", "text").mapInArrow(find_paths(words, WINDOW, GRAM), PATHS), "paths")

    in_docs = [F.min("doc").alias("first"), F.max("doc").alias("last")]
    branches = (F.min("content") < F.max("content")).alias("branches")
    anchors = paths.groupBy("anchor").agg(*in_docs, branches).where("first < last")
    shared = written(paths.join(anchors, "anchor").where("branches OR doc > first"), "shared_paths")
    span = [F.col("start"), (F.col("edges") + WINDOW - 1).alias("length")]
    straight = shared.where("NOT branches").select("doc", "text_key", *span)

    # At a branch, equal paths settle among each other; the first of each kind speaks for them all.
    kinds = shared.where("branches").groupBy("anchor", "content").agg(F.min("doc").alias("first_alike"))
    forks = shared.where("branches").join(kinds, ["anchor", "content"])
    alike = forks.where("doc > first_alike").select("doc", "text_key", *span)
    several = kinds.groupBy("anchor").agg((F.min("first_alike") < F.max("first_alike")).alias("several")).where("several")
    unlike = forks.where("doc = first_alike").join(several, "anchor", "left_semi")
    to_open = unlike.groupBy("doc", "text_key").agg(F.collect_set(F.struct("start", "edges")).alias("paths"))
    opened = texts.join(to_open, ["doc", "text_key"]).select("doc", "text_key", "text", "paths")
    edges = written(opened.mapInArrow(open_paths(words, WINDOW), WINDOWS), "edges")
    known = edges.groupBy("a", "b").agg(*in_docs).where("first < last")
    later = edges.join(known, ["a", "b"]).where("doc > first")
    single = later.select("doc", "text_key", "start", F.lit(WINDOW).alias("length"))

    found = straight.unionByName(alike).unionByName(single)
    spans = found.groupBy("doc", "text_key").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    none = F.array().cast("array<struct<start:int,length:int>>")
    met = texts.join(spans, ["doc", "text_key"], "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return met.mapInArrow(_cut, f"doc_id {doc_id}, n_words bigint, n_removed bigint, text string")
