"""Find all pairs of vectors above a cosine by a dual traversal of cover trees, and group them.

On the unit sphere a cosine is a distance, so balls bound it. Equal vectors are one
throughout. The different ones are dealt to cells around far-apart centres, and each cell
into blocks of bounded size. Every block gets a cover tree: nested levels of nodes that
lie more than a radius apart and hold all vectors within it, the radius halving from level
to level. Two trees are then walked together from their roots:

* a pair of nodes too far apart for their covering radii holds no link and is dropped;
* a pair so close that all its vectors must link is counted as a whole;
* any other pair is opened one level further, at last down to single vectors.

Cells whose covering radii keep them apart never meet. Links are counted and joined
within each task, so pairs are never listed.

Defined results: vectors that are null, empty, zero, or hold a null, NaN or infinite
component link with nothing, nor do vectors of different lengths; repeated rows are
vectors of their own and link with each other; a row with a null id is linked and
counted, but names no group, unless all of its group have none. Other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.components import connected_components
from tabprep.llm.exact_topk import usable
from tabprep.sources.storage import checkpoint_table

COSINE = 0.95
# Different vectors in a block.
BLOCK = 4096
# Cells at most; a cell of more than a block's vectors is dealt into several blocks.
CELLS = 4096
# Vectors that the cells' centres are chosen from, for each cell.
SAMPLE = 8
# Blocks that one task compares with its own.
PARTNERS = 32
# Room for rounding in bounds on distances; single vectors are always decided by their cosine.
MARGIN = 1e-7
# Error of a cosine in single precision, at most.
ROUGH = 1e-5
ROWS = 1024


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, also where squares would leave the range of doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True, initial=0)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosine))


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All whole numbers from each low to below its high, one range after the other."""
    size = high - low
    return np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)


@dataclass
class CoverTree:
    """Vectors in the order of the tree, and its nodes: node i covers rows low[i] to high[i] around row low[i]."""

    unit: np.ndarray
    order: np.ndarray
    low: np.ndarray
    high: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def opened(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Centres, radii and names of what nodes hold one level down. A single row has the name -1 - row."""
        nodes = names[names >= 0]
        split = self.last[nodes] > self.first[nodes]
        inner = _ranges(self.first[nodes[split]], self.last[nodes[split]])
        rows = np.concatenate([-1 - names[names < 0], _ranges(self.low[nodes[~split]], self.high[nodes[~split]])])
        radii = np.concatenate([np.zeros(len(rows)), self.radius[inner]])
        # Those without any reach come first.
        order = np.argsort(radii > 0, kind="stable")
        return np.concatenate([rows, self.low[inner]])[order], radii[order], np.concatenate([-1 - rows, inner])[order]

    def bounds(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row of each node or single row, and the row after its last."""
        node = np.maximum(names, 0)
        return np.where(names < 0, -1 - names, self.low[node]), np.where(names < 0, -names, self.high[node])


def _net(unit: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, float]]:
    """Deal rows to centres more than ``radius`` apart; each part starts with its centre."""
    free = np.ones(len(unit), dtype=bool)
    for start in range(0, len(unit), ROWS // 4):
        centres = start + np.flatnonzero(free[start : start + ROWS // 4])
        for centre, cosine in zip(centres, unit[centres] @ unit.T, strict=True):
            if free[centre]:
                near = free & (cosine >= 1 - radius * radius / 2)
                near[centre] = False
                rows = np.flatnonzero(near)
                free[rows] = free[centre] = False
                yield np.append(centre, rows), float(_distance(cosine[rows]).max(initial=0))


def _next_radius(unit: np.ndarray, radius: float, reach: float) -> float:
    """Half a power of two, but levels on which most vectors would stay alone are left out, down to the reach."""
    radius = 2.0 ** (np.ceil(np.log2(radius)) - 1)
    cosines = unit[:16] @ unit.T
    while radius / 2 > reach and np.median((cosines >= 1 - radius * radius / 2).sum(axis=1)) < 2:
        radius /= 2
    return radius


def cover_tree(unit: np.ndarray, reach: float) -> CoverTree:
    """The tree over the rows of ``unit``, down to nodes with a quarter of the distance at which vectors link."""
    order = np.arange(len(unit))
    nodes = [[0, len(unit), float(_distance(unit @ unit[0]).max()), 0, 0]]
    for node in nodes:
        low, high, radius = node[:3]
        node[3] = node[4] = len(nodes)
        if radius > reach / 4:
            own = order[low:high].copy()
            inner = unit[own]
            for rows, covered in _net(inner, _next_radius(inner, radius, reach)):
                order[low : low + len(rows)] = own[rows]
                nodes.append([low, low + len(rows), covered, 0, 0])
                low += len(rows)
            node[4] = len(nodes)
    low, high, radius, first, last = (np.array(c) for c in zip(*nodes, strict=True))
    return CoverTree(unit[order], order, low, high, radius, first, last)


def _groups(keys: np.ndarray) -> list[np.ndarray]:
    """The places of each key but -1."""
    order = np.argsort(keys, kind="stable")
    order = order[np.searchsorted(keys[order], 0) :]
    return np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(order) else []


def _within(
    a: CoverTree, b: CoverTree, rows: np.ndarray, others: np.ndarray, radii: np.ndarray, other_radii: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the pairs that may hold a link, and their cosines.

    Single precision finds them, with room for its error; double precision gives the cosines.
    """
    rough = a.unit[rows].astype(np.float32) @ b.unit[others].astype(np.float32).T
    single, other_single = np.count_nonzero(radii == 0), np.count_nonzero(other_radii == 0)
    bound = reach + MARGIN
    # Most pairs are of single vectors, for which one bound will do.
    near = [np.array(np.nonzero(rough[:single, :other_single] > 1 - ROUGH - bound * bound / 2))]
    for i, i_end, j in ((0, single, other_single), (single, None, 0)):
        bounds = radii[i:i_end, None] + (other_radii[j:] + bound)
        near.append(np.array(np.nonzero(rough[i:i_end, j:] > 1 - ROUGH - bounds * bounds / 2)) + [[i], [j]])
    i, j = np.hstack(near)
    if len(i) > rough.size // ROWS:
        return i, j, (a.unit[rows] @ b.unit[others].T)[i, j]
    return i, j, np.einsum("ij,ij->i", a.unit[rows[i]], b.unit[others[j]])


def linked_nodes(a: CoverTree, b: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of nodes or single rows of which all vectors link; every link is in exactly one pair."""
    reach = float(_distance(np.array(cosine)))
    # Each node on one side of an entry is to be opened against each on the other.
    open_nodes = [(np.array([0]), np.array([0]))]
    while open_nodes:
        left, right = open_nodes.pop()
        rows, radii, names = a.opened(left)
        others, other_radii, other_names = b.opened(right)
        for start in range(0, len(rows), ROWS):
            part = slice(start, start + ROWS)
            i, j, found = _within(a, b, rows[part], others, radii[part], other_radii, reach)
            i += start
            covered = radii[i] + other_radii[j]
            whole = np.where(covered == 0, found >= cosine, _distance(found) + covered <= reach - MARGIN)
            yield names[i[whole]], other_names[j[whole]]
            split = ~whole & (covered > 0)
            i, j = i[split], j[split]
            single = radii[i] == 0
            open_nodes += [(names[i[k][:1]], other_names[j[k]]) for k in _groups(np.where(single, -1, i))]
            open_nodes += [(names[i[k]], other_names[j[k][:1]]) for k in _groups(np.where(single, j, -1))]


def _joined(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least row that each row is joined with by the links (a, b), directly or not."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        lower = label.copy()
        np.minimum.at(lower, label[a], least)
        np.minimum.at(lower, label[b], least)
        while (lower[lower] != lower).any():
            lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def links_between(
    a: CoverTree, b: CoverTree, copies_a: np.ndarray, copies_b: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the rows of each tree, how many vectors of the other they link with; and what joins the rows of both."""
    upto_a, upto_b = (np.concatenate([[0], np.cumsum(c)]) for c in (copies_a, copies_b))
    change_a, change_b = np.zeros(len(copies_a) + 1, np.int64), np.zeros(len(copies_b) + 1, np.int64)
    ends: list[np.ndarray] = []
    others: list[np.ndarray] = []
    for left, right in linked_nodes(a, b, cosine):
        low, high = a.bounds(left)
        other_low, other_high = b.bounds(right)
        for change, start, end, many in (
            (change_a, low, high, upto_b[other_high] - upto_b[other_low]),
            (change_b, other_low, other_high, upto_a[high] - upto_a[low]),
        ):
            np.add.at(change, start, many)
            np.add.at(change, end, -many)
        # All rows of a node link with the first one of the other.
        ends += [_ranges(low, high), _ranges(other_low, other_high) + len(copies_a)]
        others += [np.repeat(other_low + len(copies_a), high - low), np.repeat(low, other_high - other_low)]
    joined = _joined(len(copies_a) + len(copies_b), np.concatenate(ends), np.concatenate(others))
    return np.cumsum(change_a)[:-1], np.cumsum(change_b)[:-1], joined


_TREE = {"low": np.int64, "high": np.int64, "radius": np.float64, "first": np.int64, "last": np.int64}


def _packed(block: pa.Table, reach: float) -> pa.Table:
    """A block's tree in one row, with the ids and copies of its vectors in the tree's order."""
    vectors = block["vector"].combine_chunks()
    tree = cover_tree(unit_vectors(vectors), reach)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    columns = {name: getattr(tree, name) for name in _TREE}
    columns |= {name: block[name].to_numpy()[tree.order] for name in ("id", "copies")}
    columns["vectors"] = flat[tree.order]
    # Vectors keep their own type: most are floats, which take half the room.
    row = {"block": block["block"][:1], "single": [flat.dtype == np.float32]}
    return pa.table(row | {name: pa.array([c.tobytes()], pa.binary()) for name, c in columns.items()})


def _unpacked(row: dict) -> tuple[CoverTree, np.ndarray, np.ndarray]:
    ids, copies = (np.frombuffer(row[name], np.int64) for name in ("id", "copies"))
    flat = pa.array(np.frombuffer(row["vectors"], np.float32 if row["single"] else np.float64))
    unit = unit_vectors(pa.FixedSizeListArray.from_arrays(flat, len(flat) // len(ids)))
    nodes = {name: np.frombuffer(row[name], kind) for name, kind in _TREE.items()}
    return CoverTree(unit, np.arange(len(ids)), **nodes), ids, copies


def _compared(group: pa.Table, cosine: float) -> pa.Table:
    """Number of linked vectors and joined id for the vectors of one block and its partners."""
    rows = group.to_pylist()
    tree, ids, copies = _unpacked(next(r for r in rows if r["mine"]))
    columns: tuple[list, list, list] = ([], [], [])
    for row in rows:
        if row["mine"] and not row["itself"]:
            continue
        other, other_ids, other_copies = (tree, ids, copies) if row["mine"] else _unpacked(row)
        found, found_there, joined = links_between(tree, other, copies, other_copies, cosine)
        # A block's links with itself are found from both ends already.
        linked = np.concatenate([found, np.zeros_like(found) if row["mine"] else found_there])
        both = np.concatenate([ids, other_ids])
        some = (linked > 0) | (both != both[joined])
        for out, values in zip(columns, (both, linked, both[joined]), strict=True):
            out.append(values[some])
    return pa.table({n: np.concatenate([np.empty(0, np.int64), *c]) for n, c in zip(("id", "linked", "root"), columns, strict=True)})


def far_apart(unit: np.ndarray, many: int) -> np.ndarray:
    """Rows chosen one by one, each the farthest from all before it."""
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < min(many, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def _blocks(classes: DataFrame, cosine: float, block: int) -> tuple[DataFrame, DataFrame]:
    """All blocks with their trees, and the pairs of blocks that may hold links."""
    spark = classes.sparkSession
    lengths = classes.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, many = lengths if lengths else (0, 0)
    cells = min(CELLS, -(-many // block))
    usual = classes.where(F.size("vector") == size).select("vector")
    # Which rows are chosen changes the cells, never the links.
    sample = usual.orderBy(F.xxhash64("vector")).limit(SAMPLE * cells).toArrow()["vector"].combine_chunks() if cells > 1 else None
    centres = far_apart(unit_vectors(sample), cells) if cells > 1 else None

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            cell, away = -lengths.astype(np.int64), np.zeros(len(lengths))
            usual = np.flatnonzero(lengths == size)
            if len(usual) and centres is not None:
                cosines = unit_vectors(batch["vector"].take(pa.array(usual))) @ centres.T
                cell[usual] = cosines.argmax(axis=1)
                away[usual] = _distance(cosines.max(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], [*batch.schema.names, "cell", "away"])

    kind = classes.schema["vector"].dataType.simpleString()
    members = classes.select("id", "copies", "vector").mapInArrow(
        dealt, f"id long, copies long, vector {kind}, cell long, away double"
    )
    members = checkpoint_table(members, "vector-cells")
    balls = members.groupBy("cell").agg(F.count("id").alias("vectors"), F.max("away").alias("radius"))
    balls = checkpoint_table(balls.withColumn("blocks", F.ceil(F.col("vectors") / block)), "vector-balls")
    part = F.pmod(F.xxhash64("id"), F.col("blocks"))
    members = members.join(balls.select("cell", "blocks"), "cell").select(
        "id", "copies", "vector", F.struct("cell", part.alias("part")).alias("block")
    )
    reach = float(_distance(np.array(cosine)))
    columns = "id binary, copies binary, vectors binary, low binary, high binary, radius binary, first binary, last binary"
    trees = members.groupBy("block").applyInArrow(
        lambda table: _packed(table, reach).select(["block", "single", *(c.split()[0] for c in columns.split(", "))]),
        f"block struct<cell: long, part: long>, single boolean, {columns}",
    )

    # At most CELLS cells have a centre, so their radii fit into every task.
    radii = np.full(cells, -np.inf)
    for cell, radius in balls.where("cell >= 0").select("cell", "radius").collect():
        radii[cell] = radius

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch["cell"].to_pylist():
                near = np.array([cell])
                if cell >= 0:
                    bound = radii[cell] + radii + reach + MARGIN
                    near = np.flatnonzero((_distance(centres @ centres[cell]) <= bound) & (np.arange(cells) >= cell))
                yield pa.RecordBatch.from_pydict({"cell": np.full(len(near), cell), "other": near})

    parts = balls.select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part"))
    pairs = balls.select("cell").mapInArrow(partners, "cell long, other long")
    pairs = pairs.join(parts, "cell").select(F.struct("cell", "part").alias("a"), "other")
    pairs = pairs.join(parts.withColumnRenamed("cell", "other"), "other").select("a", F.struct(F.col("other").alias("cell"), "part").alias("b"))
    return checkpoint_table(trees, "cover-trees"), pairs.where("a <= b")


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id", vector: str = "embedding", block: int = BLOCK
) -> DataFrame:
    """Each row's vec_id, n_links (other rows whose vectors reach the cosine) and component_id.

    component_id is the least id that can be reached by links, the row's own included.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    links = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    classes = rows.where(links).groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    classes = checkpoint_table(classes.withColumn("id", F.monotonically_increasing_id()), "different-vectors")
    trees, pairs = _blocks(classes, cosine, block)

    # Each pair goes to either of its blocks; those of a block are dealt into bounded groups.
    number = F.xxhash64("a", "b")
    groups = F.lit(max(1, trees.count() // PARTNERS))
    pairs = pairs.withColumns(
        {
            "own": F.when(number % 2 == 0, F.col("a")).otherwise(F.col("b")),
            "other": F.when(number % 2 == 0, F.col("b")).otherwise(F.col("a")),
            "part": F.pmod(F.shiftright(number, 1), groups),
        }
    )
    pairs = checkpoint_table(pairs.select("own", "part", "other"), "block-pairs")
    mine = pairs.groupBy("own", "part").agg(F.max(F.col("own") == F.col("other")).alias("itself"))
    mine = mine.select("own", "part", F.col("own").alias("block"), "itself", F.lit(True).alias("mine"))
    others = pairs.where("own != other").select(
        "own", "part", F.col("other").alias("block"), F.lit(False).alias("itself"), F.lit(False).alias("mine")
    )
    met = mine.union(others).join(trees, "block").drop("block")
    found = met.groupBy("own", "part").applyInArrow(
        lambda table: _compared(table, cosine), "id long, linked long, root long"
    )
    found = checkpoint_table(found, "vector-links")
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("linked").alias("linked"))

    named = classes.join(counts, "id").join(joined.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("vector", "first", "linked", F.coalesce("root", "id").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("component"))
    named = checkpoint_table(named.join(least, "root").select("vector", "linked", "component"), "vector-groups")
    # A row always links with itself, which doesn't count.
    return rows.join(named, "vector", "left").select(
        "vec_id",
        F.coalesce(F.col("linked") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
