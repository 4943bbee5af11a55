"""Token counts and ids of a byte-level BPE vocabulary, merged in bulk on ragged numpy arrays.

Texts are cut before every single space that a visible character follows; a pre-token never
spans such a place, so the tokens of a text are those of its units one after another. Units repeat
a lot: each worker remembers the tokens of the units it has seen, and merges the new ones of a
batch together.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from salescope.llm.arrays import text_slices

#: The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
UNIT_START = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?!\S)")
NO_RANK = np.iinfo(np.int32).max
SLOT_BITS = 19
#: Characters of the units that a worker remembers before it starts over; bounds its memory, not the result.
REMEMBERED_CHARS = 10_000_000
#: Text bytes tokenized at a time. The new units of a slice are merged together, in fewer steps if it is large.
SLICE_BYTES = 2_000_000


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file: visible Latin-1
    characters stand for themselves, the other bytes follow from code point 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairEncoder:
    """The vocabulary of a ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.symbol_of_byte = np.zeros(256, np.int64)
        for char, byte in _byte_symbols().items():
            self.symbol_of_byte[byte] = vocab[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges] + [0], np.int64)
        # Pairs by a multiplicative hash; the few whose slot is taken wait in a sorted list.
        slots, first = np.unique(self._slot(keys), return_index=True)
        self.slot_key, self.slot_rank = np.full(1 << SLOT_BITS, -1), np.full(1 << SLOT_BITS, NO_RANK, np.int32)
        self.slot_key[slots], self.slot_rank[slots] = keys[first], first
        others = np.setdiff1d(np.arange(len(keys)), first)
        others = others[np.argsort(keys[others])]
        self.other_keys, self.other_ranks = np.append(keys[others], 2**62), np.append(others, NO_RANK).astype(np.int32)
        self.crowded = np.zeros(1 << SLOT_BITS, bool)
        self.crowded[self._slot(keys[others])] = True
        #: Token ids of the units seen: those that follow a space (kept without it), and the others.
        self.after_space: dict[str, bytes] = {}
        self.openings: dict[str, bytes] = {}
        self.remembered = 0

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        slot = self._slot(key)
        rank = np.where(self.slot_key[slot] == key, self.slot_rank[slot], NO_RANK)
        retry = np.flatnonzero((rank == NO_RANK) & self.crowded[slot])
        at = np.searchsorted(self.other_keys, key[retry])
        rank[retry] = np.where(self.other_keys[at] == key[retry], self.other_ranks[at], NO_RANK)
        return rank

    def merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Applies, in each sequence at once, its lowest-ranked pair until no sequence has one.

        ``symbols`` holds all sequences one after another, ``owner`` the sequence of each symbol.
        Returns the surviving symbols and their owners."""
        rank = np.full(len(symbols), NO_RANK, np.int32)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self._pair_ranks(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(owner)))
            alive = lowest < NO_RANK
            if not alive.all():
                done.append((symbols[~alive], owner[~alive]))
                symbols, owner, rank, lowest = symbols[alive], owner[alive], rank[alive], lowest[alive]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == lowest)
            # In a run such as "aaa" the pairs overlap: take every second one from the left.
            new_run = np.diff(hit, prepend=-2) != 1
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run_start) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            stays = np.ones(len(symbols), bool)
            stays[hit + 1] = False
            moved = hit - np.arange(len(hit))
            symbols, owner, rank = symbols[stays], owner[stays], rank[stays]
            touched = np.zeros(len(symbols) + 1, bool)
            touched[moved] = True
            touched[moved - 1] = True
            changed = np.flatnonzero(touched[:-1])
            rank[changed] = NO_RANK
            changed = changed[changed < len(symbols) - 1]
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed] = self._pair_ranks(symbols[changed], symbols[changed + 1])
        if not done:
            return symbols, owner
        symbols, owner = (np.concatenate(part) for part in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def _merge_parts(self, parts: list[str], before: str) -> list[bytes]:
        """The token ids of each of ``parts`` with ``before`` put in front, if no pre-token spans the
        joints of the text that they make together."""
        text = before + before.join(parts) if parts else ""
        data = np.frombuffer(text.encode("utf-8"), np.uint8)
        byte_of_char = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + len(before))
        length = np.fromiter(map(len, PRE_TOKEN.findall(text)), np.int64)
        token_ends = np.cumsum(length)
        length = np.diff(byte_of_char[token_ends], prepend=0)
        symbols, owner = self.merge(self.symbol_of_byte[data], np.repeat(np.arange(len(length)), length))
        part = np.searchsorted(ends, token_ends)  # of each pre-token
        cuts = (np.cumsum(np.bincount(part[owner], minlength=len(ends))) * 4).tolist()
        ids = symbols.astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Token ids of texts without special tokens."""
        if self.remembered > REMEMBERED_CHARS:
            self.after_space.clear()
            self.openings.clear()
            self.remembered = 0
        units = [UNIT_START.split(t) if LOOSE_SPACE.search(t) else t.split(" ") for t in texts]
        openings = [u.pop(0) for u in units]
        new = {o for o in openings if o not in self.openings}
        self.remembered += sum(map(len, new))
        tight = [o for o in new if o and o == o.strip()]
        # A line feed before a visible character is a token of its own: merge all at once, drop it.
        self.openings.update(zip(tight, (ids[4:] for ids in self._merge_parts(tight, "\n")), strict=True))
        self.openings.update((o, self._merge_parts([o], "")[0]) for o in new.difference(tight))
        later = list(set().union(*units).difference(self.after_space))
        self.remembered += sum(map(len, later))
        self.after_space.update(zip(later, self._merge_parts(later, " "), strict=True))
        get = self.after_space.__getitem__
        return [self.openings[o] + b"".join(map(get, u)) for o, u in zip(openings, units, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.special_split.split(t) if self.special_split else [t] for t in texts]
        plain = iter(self._encode_plain([p for parts in split for p in parts[::2]]))
        return [
            b"".join(self.special[p].to_bytes(4, "little") if i % 2 else next(plain) for i, p in enumerate(parts))
            for parts in split
        ]


_encoders: dict[str, BytePairEncoder] = {}


def encoder(path: str) -> BytePairEncoder:
    """The encoder for a vocabulary file, loaded once per worker process."""
    if path not in _encoders:
        _encoders[path] = BytePairEncoder(path)
    return _encoders[path]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Token count of every document's whole text under a byte-level BPE vocabulary.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file that every worker can read. Special
    tokens written out in a text count as one token each; none are added. Returns one row per row
    of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens). A null or empty text has 0 bytes and 0 tokens; repeated rows stay repeated;
    other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary)
        for batch in text_slices(batches, slice_bytes=SLICE_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = np.fromiter((len(ids) // 4 for ids in coder.encode(texts)), np.int64, len(texts))
            n_bytes = np.fromiter((len(t.encode("utf-8")) for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes), pa.array(tokens), pa.array(tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {doc_id}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
