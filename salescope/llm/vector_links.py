"""Finds embeddings that nearly coincide, by traversing two cover trees at a time.

Vectors of one label are sorted so that close ones lie together and cut into blocks. Each block becomes a
cover tree: nested levels of nodes whose radius halves from level to level. Two trees are compared from the
top: if two nodes are too far apart for any link, or so close that all their vectors are linked, no pair below
them is looked at. Whole blocks are compared first, so a crowd of copies costs a few comparisons of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.numbering import numbered
from salescope.llm.storage import written
from salescope.operators.graph import connected_components
from salescope.operators.joins import join_splitting_hot_keys

BLOCK = 2048
#: Radii of the nodes below the root; below the last level are single vectors.
RADII = (1.0, 0.5, 0.25, 0.125)
#: Vectors that the sort order starts from. They shape the blocks, not the result.
PIVOTS = 256
#: Distances of unit vectors are this exact; bounds keep twice that clearance.
CLEARANCE = 1e-7


def _matrix(units: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist())).reshape(len(units), -1)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one, the space they can be compared in (label and dimensions), and a key of both."""
    for batch in batches:
        space, key, unit = [], [], []
        for label, values in zip(batch.column("label").to_pylist(), batch.column("embedding"), strict=True):
            vector = np.zeros(0) if label is None or not values.is_valid else values.values.to_numpy(zero_copy_only=False).astype(float)
            top = np.abs(vector).max(initial=0)  # NaN, also for null entries
            usable = 0 < top < np.inf
            if usable:
                vector = vector / top
                unit.append((vector / np.linalg.norm(vector)).tobytes())
                space.append(f"{label}:{len(vector)}")
                key.append(hashlib.md5(space[-1].encode() + unit[-1]).hexdigest())
            else:
                for column in (space, key, unit):
                    column.append(None)
        yield pa.RecordBatch.from_pydict({
            "vec_id": batch.column("vec_id"), "space": pa.array(space, pa.string()),
            "key": pa.array(key, pa.string()), "unit": pa.array(unit, pa.binary()),
        })


def cover_levels(x: np.ndarray) -> np.ndarray:
    """For each row of ``x`` and each level, from the root down, the row that its node is centred on.

    A node keeps its centre in all levels below. Rows farther from it than the next radius get new centres."""
    n = len(x)
    centre = np.zeros(n, np.int64)
    levels, away = [centre], _distance(x @ x[0])
    for radius in RADII:
        parent, centre = centre, centre.copy()
        left = np.flatnonzero(away > radius)
        while len(left):
            # The first row left of each parent becomes a centre; it takes the rows left within reach.
            _, first, which = np.unique(parent[left], return_index=True, return_inverse=True)
            chosen = left[first][which]
            far = _distance(np.einsum("ij,ij->i", x[left], x[chosen]))
            reached = (far <= radius) | (left == chosen)
            centre[left[reached]], away[left[reached]] = chosen[reached], far[reached]
            left = left[~reached]
        levels.append(centre)
    return np.column_stack(levels)


class _Level:
    """The nodes of one level of a tree: centres, radii, weights, and the node of each row."""

    def __init__(self, x: np.ndarray, weight: np.ndarray, centre: np.ndarray) -> None:
        self.centres, first, self.node = np.unique(centre, return_index=True, return_inverse=True)
        self.sample = first  # a row of each node
        self.radius = np.zeros(len(first))
        np.maximum.at(self.radius, self.node, _distance(np.einsum("ij,ij->i", x, x[centre])))
        self.radius[np.bincount(self.node) == 1] = 0
        self.weight = np.bincount(self.node, weights=weight)


def traverse(
    x: np.ndarray, y: np.ndarray, weights: tuple[np.ndarray, np.ndarray], trees: tuple[np.ndarray, np.ndarray], cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the rows of two trees: the weight that each row of ``x`` and of ``y`` is linked to, and pairs
    (row of ``x``, row of ``y`` plus the length of ``x``) that connect all that links connect."""
    reach = float(_distance(np.array(cosine)))
    linked_x, linked_y, joined = np.zeros(len(x)), np.zeros(len(y)), []
    above, undecided = None, np.ones((1, 1), bool)
    rows = [np.arange(len(x)), np.arange(len(y))]
    for k in range(len(RADII) + 2):
        points = k > len(RADII)
        a, b = (_Level(z, w, r if points else tree[:, k]) for z, w, r, tree in zip((x, y), weights, rows, trees, strict=True))
        if above:
            undecided = undecided[above[0].node[a.sample]][:, above[1].node[b.sample]]
        i, j = np.flatnonzero(undecided.any(1)), np.flatnonzero(undecided.any(0))
        if not len(i):
            break
        alike = x[a.centres[i]] @ y[b.centres[j]].T
        part = undecided[np.ix_(i, j)]
        if points:
            near, part = part & (alike >= cosine), np.zeros_like(part)
        else:
            apart, radii = _distance(alike), a.radius[i, None] + b.radius[j]
            near = part & (apart + radii < reach - 2 * CLEARANCE)
            part = part & ~near & (apart - radii <= reach + 2 * CLEARANCE)
        all_x, all_y = np.zeros(len(a.centres)), np.zeros(len(b.centres))
        all_x[i], all_y[j] = near @ b.weight[j], a.weight[i] @ near
        linked_x += all_x[a.node]
        linked_y += all_y[b.node]
        # All rows of a node hang together through any partner; its centre stands for them.
        p, q = np.nonzero(near)
        joined.append(np.column_stack([a.centres[i[p]], b.centres[j[q]] + len(x)]))
        for level, total, shift in ((a, all_x, 0), (b, all_y, len(x))):
            member = np.flatnonzero(total[level.node] > 0)
            joined.append(np.column_stack([member, level.centres[level.node[member]]]) + shift)
        undecided = np.zeros((len(a.centres), len(b.centres)), bool)
        undecided[np.ix_(i, j)] = part
        above = (a, b)
    return linked_x, linked_y, np.concatenate(joined)


def _smallest_connected(links: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that ``links`` connect it to."""
    least = np.arange(n)
    while True:
        low = least[links].min(1)
        if (least[links] == low[:, None]).all():
            return least
        np.minimum.at(least, links[:, 0], low)
        np.minimum.at(least, links[:, 1], low)
        least = least[least]


def _grow(table: pa.Table) -> pa.Table:
    """Adds to the rows of a block the centres of their nodes and their distance from the root."""
    x = _matrix(table.column("unit"))
    levels = cover_levels(x)
    table = table.append_column("centres", pa.array(list(levels.astype(np.int32)), pa.list_(pa.int32())))
    table = table.append_column("place", pa.array(np.arange(len(x), dtype=np.int32)))
    return table.append_column("away", pa.array(_distance(x @ x[0])))


def _compare_blocks(cosine: float):
    """For ``mapInArrow`` over pairs of blocks: drops those too far apart for links, and marks those where all
    vectors are linked as ``near``."""
    reach = float(_distance(np.array(cosine)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dots = [float(np.frombuffer(a) @ np.frombuffer(b)) for a, b in zip(*(batch.column(c).to_pylist() for c in ("root_a", "root_b")))]
            apart = _distance(np.array(dots))
            radii = batch.column("radius_a").to_numpy() + batch.column("radius_b").to_numpy()
            columns = [batch.column(c) for c in ("a", "b", "size_a", "size_b", "first_a", "first_b")]
            near = pa.array(apart + radii < reach - 2 * CLEARANCE)
            pairs = pa.RecordBatch.from_arrays([*columns, near], ["a", "b", "size_a", "size_b", "first_a", "first_b", "near"])
            yield pairs.filter(pa.array(apart - radii <= reach + 2 * CLEARANCE))

    return compare


def _link_blocks(cosine: float):
    """For ``applyInArrow`` over the rows of two blocks, or of one: the weight each is linked to, and a connected row."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("place", "ascending")])
        block = table.column("block").to_numpy()
        x, n = _matrix(table.column("unit")), table.column("n").to_numpy()
        centres = np.stack(table.column("centres").to_pylist())
        cut = int(np.searchsorted(block, block[0], "right"))
        own = cut == len(block)  # a block with itself: every pair turns up in both orders
        left, right = slice(0, cut), slice(0, None) if own else slice(cut, None)
        total_x, total_y, joined = traverse(x[left], x[right], (n[left], n[right]), (centres[left], centres[right]), cosine)
        total = total_x if own else np.concatenate([total_x, total_y])
        least = _smallest_connected(joined % cut if own else joined, len(block))
        number = table.column("_number").to_numpy()
        found = pa.table({"node": number, "linked": total.astype(np.int64), "other": number[least]})
        return found.filter(pa.array(total > 0))

    return link


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links all vectors of equal ``label`` whose cosine in double precision is at least ``cosine``.

    Returns per row of ``vectors``: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest
    ``vec_id`` that links reach, its own included) and ``kept`` (whether that is its own). The result is exact: no
    vector is left out of the search. Nothing is linked to a row whose label or vector is null, whose vector is
    empty, all zeros or of another length, or holds null or non-finite entries. Repeated rows are linked to each other.
    Other columns are not read.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, space string, key string, unit binary"
    rows = vectors.select("vec_id", "label", "embedding").mapInArrow(_units, schema)
    usable = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.any_value("space").alias("space"), F.any_value("unit").alias("unit"), F.count("*").alias("n"), F.min("vec_id").alias("first_id")
    )
    distinct = written(usable, "vectors")
    pivots = [np.frombuffer(r["unit"]) for r in distinct.orderBy("key").limit(PIVOTS).select("unit").collect()]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, alike = np.zeros(len(batch), np.int32), np.zeros(len(batch))
            units = [np.frombuffer(u) for u in batch.column("unit").to_pylist()]
            length = np.fromiter(map(len, units), np.int64, len(units))
            for d in np.unique(length):
                at, same = np.flatnonzero(length == d), [i for i, p in enumerate(pivots) if len(p) == d]
                if same:
                    dots = np.stack([units[i] for i in at]) @ np.stack([pivots[i] for i in same]).T
                    nearest[at], alike[at] = np.array(same)[dots.argmax(1)], dots.max(1)
            yield batch.append_column("pivot", pa.array(nearest)).append_column("alike", pa.array(alike))

    columns = f"key string, space string, unit binary, n bigint, first_id {id_type}"
    placed = distinct.mapInArrow(place, columns + ", pivot int, alike double")
    ordered, _ = numbered(placed, [F.col("space"), F.col("pivot"), F.desc("alike")])
    blocks = ordered.select("space", F.floor(F.col("_number") / BLOCK).alias("block"), "_number", "n", "unit")
    # A block that two spaces share is one block in each.
    blocks = blocks.withColumn("block", F.concat_ws("/", "block", "space"))
    grown = "space string, block string, _number bigint, n bigint, unit binary, centres array<int>, place int, away double"
    trees = written(blocks.groupBy("block").applyInArrow(_grow, grown), "cover-trees")

    root = F.max(F.when(F.col("place") == 0, F.col("unit")))
    tops = trees.groupBy("space", "block").agg(
        root.alias("root"), F.max("away").alias("radius"), F.sum("n").alias("size"), F.min("_number").alias("first")
    )
    pairs = tops.toDF("space", "a", "root_a", "radius_a", "size_a", "first_a").join(
        tops.toDF("space", "b", "root_b", "radius_b", "size_b", "first_b"), "space"
    ).where("a <= b").drop("space")
    ends = "a string, b string, size_a bigint, size_b bigint, first_a bigint, first_b bigint"
    pairs = written(pairs.mapInArrow(_compare_blocks(cosine), ends + ", near boolean"), "block-pairs")

    # Blocks whose vectors are all linked: sums per block, and one linked vector for all of its own.
    near = pairs.where("near")
    sides = near.select(F.col("a").alias("block"), F.col("size_b").alias("linked"), F.col("first_b").alias("other")).union(
        near.where("a != b").select("b", "size_a", "first_a")
    )
    whole = trees.select("block", F.col("_number").alias("node")).join(
        sides.groupBy("block").agg(F.sum("linked").alias("linked"), F.min("other").alias("other")), "block"
    ).select("node", "linked", "other")
    # The others: their vectors meet once per pair of blocks.
    unsure = pairs.where("NOT near").select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    met = trees.join(unsure, "block").select("a", "b", "block", "_number", "n", "unit", "centres", "place")
    single = met.groupBy("a", "b").applyInArrow(_link_blocks(cosine), "node bigint, linked bigint, other bigint")
    found = written(whole.union(single), "vector-links")

    links = found.select(F.col("node").alias("u"), F.col("other").alias("v")).union(near.select("first_a", "first_b"))
    groups = connected_components(links).toDF("_number", "component")
    totals = found.groupBy(F.col("node").alias("_number")).agg(F.sum("linked").alias("linked"))
    nodes = ordered.select("_number", "key", "first_id").join(totals, "_number").join(groups, "_number", "left")
    nodes = written(nodes.withColumn("component", F.coalesce("component", "_number")), "vector-nodes")
    names = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = join_splitting_hot_keys(nodes.select("key", "linked", "component"), names, "component")
    result = join_splitting_hot_keys(rows.select("vec_id", "key"), named.select("key", "linked", "component_id"), "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce(F.col("linked") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
