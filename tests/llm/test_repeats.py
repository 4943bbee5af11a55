"""Line, word-passage and byte-string dedup against brute force, and near-duplicate classes."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from salescope.llm import suffix_dedup
from salescope.llm.line_dedup import remove_repeated_lines
from salescope.llm.substring_dedup import remove_repeated_passages
from salescope.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.conftest import unique_ids

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_lines_against_brute_force(make_docs, corpus):
    rows = unique_ids(corpus)
    seen, expected = set(), {}
    for i, text in rows:
        lines = re.split(r"\n(?=[^\n]*\S)", text or "")
        covered = set()
        for at in range(len(lines) - 2):
            run = tuple(x.strip(" \t\n\v\f\r") for x in lines[at : at + 3])
            if run in seen:
                covered |= {at, at + 1, at + 2}
            seen.add(run)
        kept = "\n".join(x for n, x in enumerate(lines) if n not in covered) if covered else text
        expected[i] = (kept, 0 if text is None else len(lines), len(covered))
    result = remove_repeated_lines(make_docs(rows))
    assert by_id(result, "text", "n_lines", "n_removed") == expected
    assert any(removed for _, _, removed in expected.values())


def test_repeated_lines_keep_other_columns(make_docs):
    docs = make_docs([(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\n\ny"), (2, "x\na\nb\nc\n\ny")])
    result = remove_repeated_lines(docs)
    assert set(docs.columns) <= set(result.columns)
    rows = result.collect()
    assert {(r["doc_id"], r["text"], r["_key"], r["text_key"]) for r in rows} == {(1, "a\nb\nc\nd", 5, 1), (2, "x\ny", 5, 1)}
    assert len(rows) == 3


def test_repeated_passages_against_brute_force(make_docs, corpus):
    rows = unique_ids(corpus)
    seen, expected = set(), {}
    for i, text in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[at : at + 50]) for at in range(len(words) - 49)]
        covered = {n for at, w in enumerate(windows) if w in seen for n in range(at, at + 50)}
        seen.update(windows)
        expected[i] = (len(words), len(covered), " ".join(w for n, w in enumerate(words) if n not in covered))
    assert by_id(remove_repeated_passages(make_docs(rows)), "n_words", "n_removed", "text") == expected
    assert sum(removed > 0 for _, removed, _ in expected.values()) > 20


@pytest.mark.parametrize("variants", [2000, 1])
def test_repeated_bytes_against_brute_force(make_docs, corpus, variants, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_VARIANTS", variants)  # 1: all different paths are compared by hashes
    rows = unique_ids(corpus)
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), kept)
    assert by_id(remove_repeated_bytes(make_docs(rows)), "n_bytes", "n_removed", "n_spans", "kept") == expected


def bag(text):
    words = WORD.findall(text or "")
    return Counter(zip(*(words[k:] for k in range(5)), strict=False)) if len(words) > 4 else Counter([tuple(words)] if words else [])


def similarity(x, y):
    return sum((x & y).values()) / max(1, sum((x | y).values()))
