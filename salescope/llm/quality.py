"""Decides which documents hold enough running text to train on.

A linear-chain conditional random field labels every line as content or boilerplate; a document
stays if enough of its words stand in content lines. Simple counts reject hopeless texts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.arrays import BYTE_CODES, SpanHash, find_words, mix, text_bytes, text_slices

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Shares of a line that count once more when they are high.
TELLING_SHARE = 0.3
N_FEATURES = 14


def _flags(members: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(members)] = True
    return flags


_UPPER, _DIGIT = _flags(bytes(range(0x41, 0x5B))), _flags(bytes(range(0x30, 0x3A)))
_LETTER = _flags(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
_SYMBOL, _COMMON_MARK = _flags(SYMBOLS), _flags(b".,;:'\"-()")
_CHARACTER = _flags(bytes([*range(0x80), *range(0xC0, 0x100)]))  # the first byte of each code point


@dataclass
class Lines:
    """Counts of some texts, and the features of their lines that have a word.

    ``first[i]`` is the first line of text ``i``; the last entry is the number of lines."""

    counts: dict[str, np.ndarray]
    first: np.ndarray
    words: np.ndarray
    features: np.ndarray


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def _seen_before(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: whether an earlier one of its group has the same key, and whether any other has."""
    key = mix(key + group.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    earlier, other = np.zeros(len(key), bool), np.zeros(len(key), bool)
    earlier[order[1:][same]] = True
    other[order[1:][same]] = True
    other[order[:-1][same]] = True
    return earlier, other


def read_lines(texts: pa.Array) -> Lines:
    """Measures texts and their lines; null counts as empty."""
    data, offsets = text_bytes(texts)
    starts, ends, first_word = find_words(data, offsets)
    n_words = np.diff(first_word)
    text_of_word = np.repeat(np.arange(len(texts)), n_words)
    spans = SpanHash(BYTE_CODES[data])

    # Words in three-word windows that occur more than once in their text.
    windows = SpanHash(spans.spans(starts, ends), 0xD6E8FEB86659FD93).windows(3)
    whole = np.flatnonzero(text_of_word[: len(windows)] == text_of_word[2:]) if len(windows) else np.zeros(0, np.int64)
    again = whole[_seen_before(text_of_word[whole], windows[whole])[1]]
    repeated = np.zeros(len(starts), bool)
    for shift in range(3):
        repeated[again + shift] = True

    # A line runs from a line feed or the start of its text to the next; only lines with words count.
    breaks = _sums(data == 0x0A)
    line_key = breaks[starts] + text_of_word  # grows at every new line and at every new text
    first_of_line = np.flatnonzero(np.diff(line_key, prepend=-1)) if len(starts) else np.zeros(0, np.int64)
    last_of_line = np.append(first_of_line[1:], len(starts))
    text_of_line = text_of_word[first_of_line]
    cuts = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets)
    line_start = cuts[np.searchsorted(cuts, starts[first_of_line], "right") - 1]
    stops = np.union1d(np.flatnonzero(data == 0x0A), offsets)
    line_end = stops[np.searchsorted(stops, starts[first_of_line], "right")]
    duplicate, _ = _seen_before(text_of_line, spans.spans(line_start, line_end))

    def within(sums: np.ndarray) -> np.ndarray:
        return (sums[line_end] - sums[line_start]).astype(float)

    in_word = np.zeros(len(data) + 1, np.int64)
    np.add.at(in_word, starts, 1)
    np.subtract.at(in_word, ends, 1)
    characters = _sums(_CHARACTER[data] & (np.cumsum(in_word)[:-1] > 0))
    symbols, letters, words = _sums(_SYMBOL[data]), _sums(_LETTER[data]), (last_of_line - first_of_line).astype(float)
    marks = within(_sums(~(_LETTER | _DIGIT | _COMMON_MARK | _SYMBOL)[data] & (data > 0x20)))
    letters_in_line = np.maximum(within(letters), 1)
    repeats = _sums(repeated)
    shares = np.column_stack([
        np.minimum(within(symbols) / words, 1),
        np.minimum(marks / words, 1),
        within(_sums(_UPPER[data])) / letters_in_line,
        within(_sums(_DIGIT[data])) / np.maximum(within(characters), 1),
        (repeats[last_of_line] - repeats[first_of_line]) / words,
    ])
    length = [np.minimum(within(characters) / words / 20, 1), np.minimum(np.log1p(words) / 6, 1)]
    features = np.column_stack([np.ones(len(words)), shares, shares > TELLING_SHARE, *length, duplicate])

    def by_text(sums: np.ndarray, at: np.ndarray = offsets) -> np.ndarray:
        return sums[at[1:]] - sums[at[:-1]]

    counts = {
        "n_words": n_words.astype(np.int64),
        "word_chars": by_text(characters),
        "n_symbols": by_text(symbols),
        "n_dup_lines": np.bincount(text_of_line[duplicate], minlength=len(texts)),
        "n_repeat_words": by_text(repeats, first_word),
    }
    return Lines(counts, np.searchsorted(text_of_line, np.arange(len(texts) + 1)), words, features)


def _steps(first: np.ndarray) -> Iterator[np.ndarray]:
    """The first lines of all sequences, then the second lines of those that have one, and so on, with
    the longest sequences in front."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, length = first[:-1][order], length[order]
    for t in range(int(length[0]) if len(length) else 0):
        yield start[: np.searchsorted(-length, -t)] + t


@dataclass(frozen=True)
class LineModel:
    """A conditional random field over lines: label 1 is content, label 0 boilerplate.

    ``weights`` score content for a line's features; ``moves[a, b]`` scores label b after a."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, lines: Lines) -> np.ndarray:
        """The most probable labels of all lines (Viterbi)."""
        score = lines.features @ self.weights
        back = np.zeros((len(score), 2), np.int8)
        labels = np.zeros(len(score), np.int8)
        best, steps = np.zeros((0, 2)), list(_steps(lines.first))
        finals: list[tuple[np.ndarray, np.ndarray]] = []
        for t, at in enumerate(steps):
            if t:
                finals.append((steps[t - 1][len(at) :], best[len(at) :]))
                path = best[: len(at), :, None] + self.moves
                back[at] = path.argmax(1)
                best = path.max(1)
            else:
                best = np.zeros((len(at), 2))
            best[:, 1] += score[at]
        if steps:
            finals.append((steps[-1], best))
        for at, final in finals:
            labels[at] = final.argmax(1)
        for t in range(len(steps) - 1, 0, -1):
            at = steps[t]
            labels[at - 1] = back[at, labels[at]]
        return labels

    @staticmethod
    def fit(
        features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 1.0,
        shrink: float = 1e-4, shrink_moves: float = 1e-2,
    ) -> LineModel:
        """Maximum likelihood by gradient ascent; the expected labels come from forward and backward sums.

        All lines of a training text carry one label, which overstates how rarely labels change:
        ``shrink_moves`` holds the scores of moves down."""
        weights, moves = np.zeros(features.shape[1]), np.zeros((2, 2))
        speed = [np.zeros_like(weights), np.zeros_like(moves)]
        steps = list(_steps(first))
        pairs = np.concatenate([np.zeros(0, np.int64), *steps[1:]])
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[pairs - 1], labels[pairs]), 1)
        for _ in range(rounds):
            gain = np.exp(np.clip(np.column_stack([np.zeros(len(labels)), features @ weights]), -30, 30))
            forward, backward, jump = np.ones_like(gain), np.ones_like(gain), np.exp(moves)
            for t, at in enumerate(steps):
                now = gain[at] * (forward[at - 1] @ jump if t else 1)
                forward[at] = now / now.sum(1, keepdims=True)
            for at in reversed(steps[1:]):
                now = (gain[at] * backward[at]) @ jump.T
                backward[at - 1] = now / now.sum(1, keepdims=True)
            chance = forward * backward
            chance /= chance.sum(1, keepdims=True)
            joint = forward[pairs - 1][:, :, None] * jump * (gain[pairs] * backward[pairs])[:, None, :]
            joint /= joint.sum((1, 2), keepdims=True)
            slopes = (
                features.T @ (labels - chance[:, 1]) / len(labels) - shrink * weights,
                (seen - joint.sum(0)) / len(labels) - shrink_moves * moves,
            )
            for total, slope, part in zip(speed, slopes, (weights, moves), strict=True):
                total += slope**2
                part += rate * slope / np.sqrt(total + 1e-12)
        return LineModel(weights, moves)


def _line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        lines = read_lines(batch.column("text"))
        ends = pa.array((lines.first * N_FEATURES).astype(np.int32))
        features = pa.ListArray.from_arrays(ends, pa.array(lines.features.ravel().astype(np.float32)))
        columns = {"place": batch.column("place"), "quality": batch.column("quality"), "features": features}
        yield pa.RecordBatch.from_pydict(columns)


def fit_line_model(docs: DataFrame, labels: DataFrame, sample: int = 2000, max_bytes: int = 50_000) -> LineModel | None:
    """Learns the line model from labelled documents: all lines of a good one (``quality`` 1) count as
    content, all lines of a bad one as boilerplate.

    Uses at most ``sample`` documents, half of each quality, of at most ``max_bytes`` each, picked by
    a hash of their id. Returns None if a quality has no example."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality").distinct()
    by_hash = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.where("quality = 1").orderBy(*by_hash).limit(sample // 2)
    chosen = chosen.union(known.where("quality = 0").orderBy(*by_hash).limit(sample // 2))
    texts = docs.where(F.octet_length("text") <= max_bytes).select("doc_id", "text")
    examples = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    measured = examples.select(by_hash[0].alias("place"), F.col("quality").cast("int"), "text").mapInArrow(
        _line_features, "place bigint, quality int, features array<float>"
    ).toArrow().sort_by("place")
    good = measured["quality"].to_numpy()
    if len(np.unique(good)) < 2:
        return None
    features = measured["features"].combine_chunks().flatten().to_numpy().astype(float).reshape(-1, N_FEATURES)
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(measured["features"]).to_numpy())]) // N_FEATURES
    return LineModel.fit(features, first, np.repeat(good, np.diff(first)))


@dataclass(frozen=True)
class QualityRules:
    """The base rules and the line model (None: every line is content)."""

    model: LineModel | None
    min_content: float

    def judge(self, texts: pa.Array) -> dict[str, pa.Array]:
        """The columns of ``judge_quality`` for some texts, without their ids."""
        lines = read_lines(texts)
        content = self.model.decode(lines) if self.model else np.ones(len(lines.words))
        good = np.concatenate([[0], np.cumsum(lines.words * content)])
        n_words = lines.counts["n_words"]
        share = (good[lines.first[1:]] - good[lines.first[:-1]]) / np.maximum(n_words, 1)
        failed = (n_words < MIN_WORDS) | (100 * lines.counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words)
        return {k: pa.array(v, pa.int64()) for k, v in lines.counts.items()} | {
            "base_failed": pa.array(failed),
            "kept": pa.array(~failed & (share >= self.min_content)),
            "content_share": pa.array(share, mask=n_words == 0),
        }


def judge_quality(docs: DataFrame, labels: DataFrame, min_content: float = 0.5) -> DataFrame:
    """Judges every document by its whole text.

    Words are separated by ASCII white space. Returns per row of ``docs``: ``doc_id``, ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal
    an earlier line), ``n_repeat_words`` (words in three-word windows found twice or more),
    ``base_failed`` (under 50 words, or over half of them repeated), ``kept`` (not failed, and at
    least ``min_content`` of its words in content lines) and ``content_share`` (null without words).
    A null text counts as empty and fails. Without labels of both kinds every line is content.
    """
    rules = QualityRules(fit_line_model(docs, labels), min_content)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | rules.judge(batch.column("text")))

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge,
        f"doc_id {doc_id}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double",
    )


def drop_poor(docs: DataFrame, labels: DataFrame, min_content: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all columns, that ``judge_quality`` keeps."""
    rules = QualityRules(fit_line_model(docs, labels), min_content)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(rules.judge(batch.column("text"))["kept"])

    return docs.mapInArrow(keep, docs.schema)
