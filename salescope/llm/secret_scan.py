"""Finds credentials in texts, with a trigram index in front of the regular expressions.

From each rule's expression follows a Boolean query over trigrams that any match must contain.
Every slice of the corpus gets an index from those trigrams to its texts; the query picks the
candidates, and only they are searched. A rule that implies no trigram searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.arrays import text_bytes, text_slices

#: A trigram query: any of these sets of trigrams, each of which is needed in full.
Query = list[frozenset[str]]
#: Strings that a part of an expression may stand for are listed up to this number.
MAX_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _strings(item: tuple) -> list[str] | None:
    """All strings that one element of a parsed expression can match, or None if there are many."""
    kind, value = item
    if kind is op.LITERAL:
        return [chr(value)]
    if kind is op.IN:
        members = [v for k, v in value if k is op.LITERAL]
        return [chr(v) for v in members] if len(members) == len(value) else None
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        options = [_joined(branch) for branch in value[1]]
        return None if None in options else [s for option in options for s in option]
    if kind is op.MAX_REPEAT and value[1] <= 3:
        part = _joined(value[2])
        return part and ["".join(p) for n in range(value[0], value[1] + 1) for p in product(part, repeat=n)]
    return None


def _joined(items: list[tuple]) -> list[str] | None:
    out = [""]
    for item in items:
        part = _strings(item)
        if part is None or len(out) * len(part) > MAX_STRINGS:
            return None
        out = [a + b for a in out for b in part]
    return out


def trigram_query(pattern: str) -> Query:
    """Trigrams (lower case) that every match of ``pattern`` contains; an empty list: none known."""
    runs, run = [], [""]
    for item in [*_parser.parse(pattern), None]:
        part = item and _strings(item)
        if part and len(run) * len(part) <= MAX_STRINGS:
            run = [a + b for a in run for b in part]
        else:
            runs.append(run)
            run = part or [""]
    runs.append(run)
    queries = [{frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in map(str.lower, run)} for run in runs]
    queries = [q for q in queries if frozenset() not in q]
    if not queries:
        return []
    # One run is enough: the expression itself decides about its candidates.
    query = min(queries, key=len)
    return sorted((q for q in query if not any(other < q for other in query)), key=sorted)


class TrigramIndex:
    """Posting lists (sorted text numbers) of chosen trigrams over the texts of one slice."""

    def __init__(self, trigrams: list[str]) -> None:
        self.code = {t: int.from_bytes(t.encode("ascii"), "big") for t in trigrams}
        self.wanted = np.zeros(1 << 24, bool)
        self.wanted[list(self.code.values())] = True
        self.lower = np.arange(256, dtype=np.int32)
        self.lower[ord("A") : ord("Z") + 1] += 32

    def build(self, texts: pa.Array) -> dict[str, np.ndarray]:
        data, offsets = text_bytes(texts)
        low = self.lower[data]
        codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
        at = np.flatnonzero(self.wanted[codes])
        text = np.searchsorted(offsets, at, "right") - 1
        within = at + 2 < offsets[text + 1]
        at, text = codes[at[within]], text[within]
        return {t: np.unique(text[at == code]) for t, code in self.code.items()}


def candidates(query: Query, postings: dict[str, np.ndarray], n_texts: int) -> np.ndarray:
    """The texts that satisfy a trigram query."""
    if not query:
        return np.arange(n_texts)
    return reduce(np.union1d, [reduce(np.intersect1d, [postings[t] for t in sorted(needed)]) for needed in query])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """The spans of every rule in every document's whole text.

    Returns ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end`` (characters, end
    exclusive) ordered by start and then by the order of ``rules``. Matches of one rule don't
    overlap, those of different rules may. A null or empty text has no spans. One row per row of
    ``docs``; other columns are not read.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for needed in query for t in needed})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(trigrams)
        compiled = [(number, rule, re.compile(rule.pattern)) for number, rule in enumerate(rules)]
        for batch in text_slices(batches):
            column = batch.column("text")
            postings, texts = index.build(column), column.to_pylist()
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for number, rule, pattern in compiled:
                for i in candidates(queries[rule.kind], postings, len(texts)).tolist():
                    for m in pattern.finditer(texts[i] or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[i].append((m.start(), number, m.end()))
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(f)] for f in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {doc_id}, spans array<struct<kind:string,start:bigint,end:bigint>>"
    )


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans each base rule has (``n_assign``, ``n_access``, ``n_hex``), a
    SHA-256 checksum of the base spans, and all spans as text. See ``find_secrets``."""
    base = [rule.kind for rule in BASE_RULES]

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return find_secrets(docs).select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in base],
        F.sha2(spans_text(of(*base)), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )
