"""The conversation trie against a plain dictionary of prefixes. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from salescope.llm.prefix_trie import conversation_turns, prefix_trie, with_shared_openings


def _rebuilt(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    result = {}
    for c, ts in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        result[c] = tuple(own.get(c - c % 20, [])[:h] + ts[h:])
    return result


def _trie(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if convs[c] == node).encode()).hexdigest())
        for node, m in members.items()
    )


def _rows(kind):
    rng = random.Random(kind)
    texts = ["hello there", "what is  it?", "", None, "a b\tc\nd", "ja ja ja"]
    sizes = {"short": (0, 5), "hot": (1, 3), "long": (0, 70)}[kind]
    rows = []
    for c in rng.sample(range(400), 150):
        # Most long conversations are one sentence over and over, so they share many turns.
        turns = [(i, rng.choice(["user", None]), rng.choice(texts)) for i in range(rng.randint(*sizes))]
        if kind == "hot" and c % 3 or kind == "long" and c % 4:
            turns = [(i, "user", "go on") for i in range(len(turns))]
        rows += [(c, *t) for t in turns]
    return [*rows, *rows[:5], (7, None, "user", "first of all"), (None, 1, "user", "lost"), (20, 0, None, None)]


@pytest.mark.parametrize("coalesce", ["true", "false"])
@pytest.mark.parametrize("kind", ["short", "hot", "long"])
def test_trie_matches_all_prefixes(spark, kind, coalesce):
    rows = _rows(kind)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # off: every shuffle partition is a range of its own
    spark.conf.set(setting, coalesce)
    try:
        table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn int, role string, text string, key int")
        got = prefix_trie(with_shared_openings(conversation_turns(table))).collect()
    finally:
        spark.conf.unset(setting)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == _trie(_rebuilt(rows))


def test_trie_of_nothing(spark):
    table = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert prefix_trie(conversation_turns(table)).count() == 0
