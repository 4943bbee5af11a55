"""The trie of conversations: every sequence of first turns that conversations share, with its totals.

Conversations are dealt to tasks by ranges of their turns, so all that begin alike lie next to each other. A
task sorts its conversations as a matrix of turn ids and reads all nodes off the changes from row to row.
Only nodes on its first and last row can go on in another range; these are few and are put together by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.storage import written

#: Turns compared at a time: the width of the padded matrices. Longer conversations take several.
WIDTH = 16
ID_BYTES = 16
NODES = (
    "part int, edge int, parent_edge int, key string, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, ends string, words bigint, on_last boolean, "
    "last_end boolean"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """Per ``conv_id`` its ``turns`` in order (null first, equal turn numbers by content): a hash of role and text, and the words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"),
    )
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", "id", "words")
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def with_shared_openings(listed: DataFrame, every: int = 20, most: int = 3) -> DataFrame:
    """Conversations whose first turns are those of the conversation that leads their block of ``every`` ids.

    Conversation c takes over the first h turns of c - c % ``every`` (all if it has fewer, none if it is absent),
    where h is the CRC-32 of its decimal id modulo ``most`` + 1, and then its own turns after the first h."""
    leader = F.col("conv_id") - F.pmod("conv_id", F.lit(every))
    heads = listed.where(leader == F.col("conv_id")).select(F.col("conv_id").alias("leader"), F.slice("turns", 1, most).alias("head"))
    h = (F.crc32(F.col("conv_id").cast("string")) % (most + 1)).cast("int")
    joined = listed.withColumns({"leader": leader, "h": h}).join(heads, "leader", "left")
    opening = F.slice(F.coalesce("head", F.slice("turns", 1, 0)), F.lit(1), F.col("h"))
    own = F.slice("turns", F.col("h") + 1, F.greatest(F.size("turns") - F.col("h"), F.lit(0)))
    return joined.select("conv_id", F.concat(opening, own).alias("turns"))


def _block(ids: np.ndarray, first: np.ndarray, length: np.ndarray, start: int) -> np.ndarray:
    """Turns ``start`` to ``start + WIDTH`` of some rows as a matrix; -1 where a row has ended."""
    place = start + np.arange(WIDTH)
    inside = place < length[:, None]
    return np.where(inside, ids[np.where(inside, first[:, None] + place, 0)], -1)


def sorted_rows(ids: np.ndarray, first: np.ndarray, length: np.ndarray, conv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows by their turns, then by ``conv``, and how many turns each shares with the row before.

    Sorts the last turns first; rows that have ended by then keep their order and come first."""
    order = np.argsort(conv, kind="stable")
    for start in range((int(length.max()) - 1) // WIDTH * WIDTH, -1, -WIDTH):
        going = length[order] > start
        rows = order[going]
        block = _block(ids, first[rows], length[rows], start)
        order = np.concatenate([order[~going], rows[np.lexsort(block.T[::-1])]])
    first, length = first[order], length[order]
    shared, start, pairs = np.zeros(len(order), np.int64), 0, np.arange(1, len(order))
    while len(pairs):
        before, after = (_block(ids, first[p], length[p], start) for p in (pairs - 1, pairs))
        changed = np.logical_or.accumulate((before != after) | (after < 0), axis=1)
        same = WIDTH - changed.sum(1)
        shared[pairs] += same
        pairs, start = pairs[same == WIDTH], start + WIDTH
    shared[0] = -1  # not even the root has begun
    return order, shared


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range of conversations, as if there were no others.

    A node's totals are sums over its rows, each compared with the row before. So totals of a node that goes on in
    the next range can be added up, once its first row there is known to share turns with the row before."""
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    conv = table.column("conv_id").to_numpy()
    paths, words = table.column("path").to_pylist(), table.column("words").combine_chunks()
    length = np.fromiter(map(len, paths), np.int64, len(paths)) // ID_BYTES
    first = np.cumsum(length) - length
    ids = np.unique(np.frombuffer(b"".join(paths) + bytes(ID_BYTES), f"S{ID_BYTES}"), return_inverse=True)[1]
    read = np.append(0, np.cumsum(words.flatten().to_numpy()))  # words of all turns before a place
    order, shared = sorted_rows(ids, first, length, conv)
    conv, first, length, n = conv[order], first[order], length[order], len(order)

    # One cell per row and depth 0 to its length, in order of depth.
    row = np.repeat(np.arange(n), length + 1)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(length + 1) - length - 1, length + 1)
    by_depth = np.argsort(depth, kind="stable")
    cell = np.empty(len(row), np.int64)
    cell[by_depth] = np.arange(len(row))
    of_row = np.cumsum(length + 1) - length - 1  # where a row's cells begin in `cell`
    row, depth = row[by_depth], depth[by_depth]
    starts = np.flatnonzero(shared[row] < depth)
    node = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(row)))
    total = np.add.reduceat
    saved = np.maximum(read[first[row] + np.maximum(shared[row], 0)] - read[first[row] + np.maximum(depth - 1, 0)], 0)
    leaf = np.append(shared[1:], -1) < length
    n_convs, least = np.diff(starts, append=len(row)), np.minimum.reduceat(conv[row], starts)
    n_ends = total((length[row] == depth).astype(np.int64), starts)
    head, level = row[starts], depth[starts]
    parent = np.where(level > 0, node[cell[of_row[head] + np.maximum(level - 1, 0)]], -1)

    edge = np.full(len(starts), -1)
    firsts, lasts = (node[cell[of_row[r] : of_row[r] + length[r] + 1]] for r in (0, n - 1))
    edge[firsts] = np.arange(len(firsts))
    other = lasts[edge[lasts] < 0]
    edge[other] = len(firsts) + np.arange(len(other))
    keys: dict[int, str] = {}
    for r, nodes in ((0, firsts), (n - 1, lasts)):
        path, digest = paths[order[r]], hashlib.md5()
        for d, at in enumerate(nodes.tolist()):
            digest.update(path[(d - 1) * ID_BYTES : d * ID_BYTES] if d else b"")
            keys[at] = digest.hexdigest()
    ends, hashes = [None] * len(starts), [NO_ENDS] * len(starts)
    for at in np.flatnonzero(n_ends).tolist():
        members = ",".join(map(str, conv[head[at] : head[at] + n_ends[at]].tolist()))
        if edge[at] >= 0:
            ends[at] = members
        else:
            hashes[at] = hashlib.sha256(members.encode()).hexdigest()
    on_last = np.isin(np.arange(len(starts)), lasts)
    of_edge = np.where(parent >= 0, edge[parent], -1)
    yield pa.RecordBatch.from_pydict({
        "part": pa.array(np.full(len(starts), TaskContext.get().partitionId(), np.int32)),
        "edge": pa.array(edge.astype(np.int32), mask=edge < 0),
        "parent_edge": pa.array(of_edge.astype(np.int32), mask=of_edge < 0),
        "key": pa.array([keys.get(i) for i in range(len(starts))], pa.string()),
        "depth": pa.array(level),
        "conv_id": pa.array(least),
        "parent_conv_id": pa.array(least[parent], mask=parent < 0),
        "n_convs": pa.array(n_convs),
        "n_children": pa.array(total(((shared[row] <= depth) & (length[row] > depth)).astype(np.int64), starts)),
        "n_leaves": pa.array(total(leaf[row].astype(np.int64), starts)),
        "saved_tokens": pa.array(total(saved, starts)),
        "ends_sha256": pa.array(hashes),
        "ends": pa.array(ends, pa.string()),
        "words": pa.array(read[first[head] + level] - read[first[head]]),
        "on_last": pa.array(on_last),
        "last_end": pa.array(on_last & (level == length[-1])),
    })


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of all ``ends`` of each ``key``, whose rows follow one another."""
    key, digest = None, None
    for batch in batches:
        done = []
        for now, ends in zip(batch["key"], batch["ends"]):
            if now == key:
                digest.update(b",")
            else:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = now, hashlib.sha256()
            digest.update(ends.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])


def prefix_trie(listed: DataFrame) -> DataFrame:
    """Every node of the trie of ``listed`` conversations (unique ``conv_id``, ``turns`` with ``id`` and ``words``).

    A node of depth d is a sequence of d first turns; its members are the conversations that begin with it. The root
    has depth 0 and all conversations, also those without turns. Returns per node: ``conv_id`` (smallest
    member), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in its subtree), ``saved_tokens`` (words that need no second reading if each node of the
    subtree is read once), ``ends_sha256`` (hash of the ids of members that end here). No conversations, no nodes.

    A task holds one range of conversations, 30 bytes a turn, so a single conversation has to fit as well.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["id"]), ""))
    rows = listed.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["words"]).alias("words"))
    nodes = written(rows.repartitionByRange("path", "conv_id").mapInArrow(_shard_nodes, NODES), "trie")

    # A key found in several ranges is one node; a range that isn't its first begins inside it.
    edges = nodes.where("edge IS NOT NULL")
    spans = edges.groupBy("key").agg(F.min("part").alias("from_part"), F.max("part").alias("to_part"))
    edges = edges.join(spans, "key")
    going_on = F.col("part") > F.col("from_part")
    joints = edges.groupBy("part").agg(
        F.max(F.when(going_on, F.struct("depth", "words"))).alias("shared"),
        F.max(F.col("last_end") & (F.col("part") < F.col("to_part"))).alias("extended"),
    )
    own_words = F.coalesce(F.col("words") - F.col("words_above"), F.lit(0))
    above = edges.select("part", F.col("edge").alias("parent_edge"), F.col("words").alias("words_above"))
    joined = edges.join(joints, "part").join(above, ["part", "parent_edge"], "left")
    joined = joined.withColumns({
        "saved_tokens": F.col("saved_tokens") + F.when(going_on, F.col("shared.words") - F.col("words") + own_words).otherwise(0),
        "n_children": F.col("n_children") - (going_on & (F.col("depth") < F.col("shared.depth"))).cast("int"),
        "n_leaves": F.col("n_leaves") - (F.col("on_last") & F.col("extended")).cast("int"),
    })
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = joined.groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.min(F.struct("part", "parent_edge")).alias("at"))
    pieces = edges.where("ends IS NOT NULL").select("key", "part", "ends").repartition("key").sortWithinPartitions("key", "part")
    hashes = pieces.select("key", "ends").mapInPandas(_hash_ends, "key string, ends_sha256 string")
    merged = written(merged.join(hashes, "key", "left").fillna(NO_ENDS, "ends_sha256"), "trie-joints")

    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("edge IS NULL").select(*columns, "parent_conv_id", "part", "parent_edge")
    outer = merged.select(*columns, F.lit(None).cast("bigint").alias("parent_conv_id"), "at.part", "at.parent_edge")
    parents = edges.select("part", F.col("edge").alias("parent_edge"), "key").join(merged.select("key", F.col("conv_id").alias("merged_id")), "key")
    linked = inner.union(outer).join(parents.drop("key"), ["part", "parent_edge"], "left")
    return linked.select(
        "conv_id", "depth", F.coalesce("merged_id", "parent_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
