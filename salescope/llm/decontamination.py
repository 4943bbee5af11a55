"""Finds benchmark passages in documents, also where some words were changed, added or dropped.

Edits shift all words after them, so position by position a copy soon looks unlike its source. The
CGK embedding reads a text by a random walk (each word, with shared random bits, decides whether the
walk moves on), and two walks over similar texts fall back into step after an edit: a small edit
distance becomes a small Hamming distance. Sampled steps of the embedding are then keys of a
locality-sensitive hash, repeated with new random bits. As walks can miss copies, items are also cut
into one part more than a copy may have edits: one part then stands in the copy unchanged. Every match
of keys or parts is verified by its edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.llm.arrays import BYTE_CODES, SpanHash, find_words, mix, text_bytes, text_slices

#: Items with fewer words and fewer letters and digits are no passages: such word runs occur everywhere.
MIN_WORDS, MIN_LETTERS = 5, 20
#: Independent walks, and steps sampled from each. With a tenth of the words edited, a walk's samples
#: all agree in about a third of cases, so 16 walks miss fewer than one passage in a hundred.
WALKS, SAMPLES = 16, 4
#: Items searched for in one pass over the documents; larger benchmarks take several.
BLOCK_ITEMS, BLOCK_BYTES = 10_000, 8_000_000
TABLE_BITS = 20
#: Words by which an item's part is looked up; of longer parts, the first ones.
PART_WORDS = 8

#: Letters in lower case; ASCII characters other than letters and digits separate words.
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[[b for b in range(128) if not chr(b).isalnum()]] = 0x20
_NORMAL[ord("A") : ord("Z") + 1] += 32

#: Characters of scripts without spaces, each a word: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


def _split_unspaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts words before and after each character of a script without spaces."""
    at = np.flatnonzero(data >= 0xE0)
    if not len(at):
        return starts, ends
    size = np.where(data[at] >= 0xF0, 4, 3)
    byte = [data[np.minimum(at + i, len(data) - 1)].astype(np.int64) & 0x3F for i in range(4)]
    three = (byte[0] & 0x0F) << 12 | byte[1] << 6 | byte[2]
    code = np.where(size == 4, (byte[0] & 0x07) << 18 | byte[1] << 12 | byte[2] << 6 | byte[3], three)
    alone = np.any([(code >= a) & (code <= b) for a, b in _UNSPACED], axis=0)
    cuts = np.union1d(at[alone], (at + size)[alone])
    word = np.searchsorted(starts, cuts, "right") - 1
    cuts = cuts[(cuts > starts[word]) & (cuts < ends[word])]
    return np.union1d(starts, cuts), np.union1d(ends, cuts)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word, the first word of each text, and where words start and end in their text."""
    data, offsets = text_bytes(texts)
    data = _NORMAL[data]
    starts, ends = _split_unspaced(data, *find_words(data, offsets)[:2])
    first = np.searchsorted(starts, offsets)
    shift = np.repeat(offsets[:-1], np.diff(first))
    return SpanHash(BYTE_CODES[data]).spans(starts, ends), first, starts - shift, ends - shift


def _table(codes: np.ndarray) -> np.ndarray:
    """A lookup by the low bits of codes: false only for codes that are not among the given ones."""
    table = np.zeros(1 << TABLE_BITS, bool)
    table[codes & np.uint64((1 << TABLE_BITS) - 1)] = True
    return table


def _pairs(codes: np.ndarray) -> np.ndarray:
    """The hash of each word with the next one."""
    return mix(codes[:-1] ^ (codes[1:] >> np.uint64(1)))


class PassageIndex:
    """An index over benchmark items that finds near copies of them in batches of texts."""

    def __init__(self, ids: list, texts: list[str], similarity: float) -> None:
        codes, first, _, _ = _words(pa.array(texts, pa.string()))
        lengths = np.diff(first)
        self.similarity = similarity
        self.ids = ids
        self.items = [codes[a:b] for a, b in zip(first, first[1:], strict=False)]
        self.masks: list[dict[int, int]] = []
        for item in self.items:
            masks: dict[int, int] = {}
            for i, word in enumerate(item.tolist()):
                masks[word] = masks.get(word, 0) | 1 << i
            self.masks.append(masks)
        # Windows are as long as the items: one set of walks for each power of two of words.
        self.sizes = []
        for size in (1 << p for p in range(2, 40)):
            members = np.flatnonzero((lengths >= max(size, MIN_WORDS)) & (lengths < 2 * size))
            if len(members):
                keys = self._keys(codes, first[members], first[members + 1], size)
                flat, item = keys.ravel(), np.tile(members, WALKS)
                order = np.argsort(flat, kind="stable")
                vocabulary = _table(np.concatenate([self.items[m] for m in members]))
                pairs = _table(np.concatenate([_pairs(self.items[m]) for m in members]))
                self.sizes.append((size, vocabulary, pairs, _table(flat), flat[order], item[order]))

        letters = [sum(c.isalnum() for c in text) if n < MIN_WORDS else 0 for n, text in zip(lengths, texts, strict=True)]
        self.parts = self._parts(codes, first, (lengths >= MIN_WORDS) | (np.array(letters, int) >= MIN_LETTERS))

    def _parts(self, codes: np.ndarray, first: np.ndarray, searched: np.ndarray) -> list[tuple]:
        """For each length of parts: a table of their hashes, the sorted hashes, and their items and places there."""
        spans = SpanHash(codes)
        by_length: dict[int, list[tuple[int, int]]] = {}
        for item in np.flatnonzero(searched).tolist():
            n = len(self.items[item])
            count = min(self._most_edits(n) + 1, n)
            cuts = [n * i // count for i in range(count + 1)] if n else []
            for a, b in zip(cuts, cuts[1:], strict=False):
                by_length.setdefault(min(b - a, PART_WORDS), []).append((item, a))
        parts = []
        for length, members in sorted(by_length.items()):
            item, place = np.array(members).T
            at = first[item] + place
            hashes = spans.spans(at, at + length)
            order = np.argsort(hashes, kind="stable")
            parts.append((length, _table(hashes), hashes[order], item[order], place[order]))
        return parts

    def _unchanged_parts(self, codes: np.ndarray, text: np.ndarray) -> set[tuple[int, int, int]]:
        """Where items would start whose parts stand in the texts: (text, first word, item)."""
        found: set[tuple[int, int, int]] = set()
        spans = SpanHash(codes)
        for length, table, hashes, items, places in self.parts:
            windows = spans.windows(length)
            at = np.flatnonzero(table[windows & np.uint64((1 << TABLE_BITS) - 1)])
            at = at[text[at] == text[at + length - 1]]
            begin, stop = np.searchsorted(hashes, windows[at], "left"), np.searchsorted(hashes, windows[at], "right")
            count = stop - begin
            at, part = np.repeat(at, count), np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
            found.update(zip(text[at].tolist(), (at - places[part]).tolist(), items[part].tolist(), strict=True))
        return found

    @staticmethod
    def _keys(codes: np.ndarray, at: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
        """One key per walk (rows) for each window that starts at ``at`` and may read up to ``end``."""
        steps = size * 3 // 2
        random = np.random.default_rng(size)
        codes = np.append(codes, np.uint64(0))
        out = np.empty((WALKS, len(at)), np.uint64)
        for walk in range(WALKS):
            sampled = set(random.choice(steps, SAMPLES, replace=False).tolist())
            moves = random.integers(1, 2**63, steps, np.uint64) | np.uint64(1)
            place, key = at.copy(), np.full(len(at), walk, np.uint64)
            for step in range(max(sampled) + 1):
                word = np.where(place < end, codes[place], np.uint64(0))
                if step in sampled:
                    key = mix(key ^ word)
                place += ((word * moves[step]) >> np.uint64(63)).astype(np.int64)
            out[walk] = key
        return out

    def _most_edits(self, length: int) -> int:
        return int(round((1 - self.similarity) * length, 6))

    def _distance(self, item: int, text: list[int]) -> tuple[int, int]:
        """Fewest word edits that turn the item into a part of ``text``, and where that part ends."""
        masks, n = self.masks[item], len(self.items[item])
        full, top = (1 << n) - 1, 1 << n - 1
        up, down, score = full, 0, n
        best = n, 0
        for i, word in enumerate(text):
            same = masks.get(word, 0)
            diagonal = (((same & up) + up) ^ up) | same
            right, left = down | ~(diagonal | up) & full, up & diagonal
            score += bool(right & top) - bool(left & top)
            right, left = right << 1 & full, left << 1 & full
            up, down = left | ~(same | down | right) & full, right & (same | down)
            best = min(best, (score, i + 1))
        return best

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """Near copies as (text, item, edits, first byte, end byte): the best one of each item per text."""
        codes, first, starts, ends = _words(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        low = np.uint64((1 << TABLE_BITS) - 1)
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        paired = _pairs(codes)
        candidates = self._unchanged_parts(codes, text)
        for size, vocabulary, pairs, table, keys, items in self.sizes:
            # However a near copy's edits are spread, each spoils one word and two pairs of neighbours.
            edits = self._most_edits(2 * size - 1)
            end = np.minimum(np.arange(len(codes)) + size, first[text + 1])
            known = np.concatenate([[0], np.cumsum(vocabulary[codes & low])])
            likely = known[end] - known[:-1] >= size - edits
            known = np.concatenate([[0], np.cumsum(pairs[paired & low])])
            likely &= known[end - 1] - known[: len(codes)] >= size - 1 - 2 * edits
            at = np.flatnonzero(likely)
            for row in self._keys(codes, at, first[text[at] + 1], size) if len(at) else ():
                hit = np.flatnonzero(table[row & low])
                begin, stop = np.searchsorted(keys, row[hit], "left"), np.searchsorted(keys, row[hit], "right")
                for start, a, b in zip(at[hit].tolist(), begin.tolist(), stop.tolist(), strict=True):
                    candidates.update((int(text[start]), start, item) for item in items[a:b].tolist())
        for owner, start, item in sorted(candidates):
            length = len(self.items[item])
            slack = self._most_edits(length)
            begin, stop = max(start - slack, int(first[owner])), min(start + length + slack, int(first[owner + 1]))
            window, words = codes[begin:stop].tolist(), self.masks[item].keys()
            if len(words & set(window)) < len(words) - slack:
                continue  # each edit takes away one of the item's different words at most
            edits, last = self._distance(item, window)
            if edits <= slack and edits < found.get((owner, item), (length,))[0]:
                found[owner, item] = edits, max(begin, begin + last - length), begin + last
        return [(t, i, edits, int(starts[a]), int(ends[b - 1])) for (t, i), (edits, a, b) in sorted(found.items())]

def _indexes(benchmark: DataFrame, similarity: float) -> Iterator[PassageIndex]:
    """The benchmark in blocks of bounded size, each as an index."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if len(ids) == BLOCK_ITEMS or size > BLOCK_BYTES:
            yield PassageIndex(ids, texts, similarity)
            ids, texts, size = [], [], 0
    yield PassageIndex(ids, texts, similarity)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Benchmark items that occur in documents, up to ``1 - similarity`` edits per word of the item.

    Words are compared without case and ASCII punctuation; in scripts without spaces each character is a
    word. Returns one row per row of ``docs`` and item
    found in it: ``doc_id``, ``item_id``, ``edits`` (words changed, added or dropped in the best match) and
    ``passage``, the text found. Null texts, and items that are null or have under five words and under
    20 letters and digits, never match.
    Other columns are not read.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_type}, edits int, passage string"
    result = None
    for index in _indexes(benchmark, similarity):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                texts = batch.column("text")
                for text, item, edits, start, end in shared.value.find(texts):
                    passage = texts[text].as_py().encode("utf-8")[start:end].decode("utf-8")
                    row = {"doc_id": batch.column("doc_id").slice(text, 1), "item_id": [shared.value.ids[item]]}
                    yield pa.RecordBatch.from_pydict(row | {"edits": pa.array([edits], pa.int32()), "passage": [passage]})

        part = docs.select("doc_id", "text").mapInArrow(find, schema)
        result = part if result is None else result.unionByName(part)
    return result


def drop_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all columns, in which ``find_leaks`` finds no benchmark item."""
    for index in _indexes(benchmark, similarity):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                leaking = {match[0] for match in shared.value.find(batch.column("text"))}
                yield batch.filter(pa.array([i not in leaking for i in range(len(batch))]))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
