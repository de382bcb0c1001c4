"""Near-duplicate vectors by dual traversal of cover trees.

Two vectors with the same label are linked when their cosine reaches a
threshold.  On the unit sphere that is a distance, so pairs can be ruled out by
the triangle inequality.

Vectors are dealt out by their nearest of a fixed number of pivots, and runs of
at most ``BLOCK_ROWS`` of them form blocks.  Each block is a cover tree, built
once and stored: nested levels of nodes whose radii halve from level to level.  Two blocks meet only if
their covering balls come near enough.  The traversal descends both trees at
once: a pair of nodes is dropped when all vectors below are too far apart, is
counted whole when all are near enough, and is opened otherwise.  Vectors are
compared in double precision at the bottom, so the pairs are exact.

Exact copies are folded into one vector with a weight first.  Large groups of
near copies return counts and a spanning set of links, never all their pairs.

Vectors that are null, all zeros, or hold null or non-finite components, and
rows without a label, are linked with nothing.  Vectors of different lengths are
never linked.  A repeated vec_id counts as another vector with the same id.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.rotated_codes import usable
from tillroll.llm.storage import stored
from tillroll.sources.inputs import read_table

COSINE = 0.93
BLOCK_ROWS = 2048
PIVOTS = 64
LEAF_ROWS = 32
#: A node is divided only if its parts hold at least this many vectors on average; else it is a leaf.
CHILD_ROWS = 8
_SLACK = 1e-7  # covers rounding in the bounds; the pairs themselves are compared exactly


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines between all unit vectors of ``a`` and of ``b``."""
    return a @ b.T


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all unit vectors of ``a`` and of ``b``."""
    return np.sqrt(np.maximum(2 - 2 * _cosines(a, b), 0))


class CoverTree:
    """Nested balls around some of the points: node i holds points order[first[i]:last[i]]."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.order = np.arange(len(points))
        self.first, self.last, self.centre, self.radius, self.children = [], [], [], [], []
        far = _distances(points, points[:1])[:, 0]
        self._grow(0, len(points), 0, far, float(far.max()))
        self.first, self.last, self.centre = (np.array(x, int) for x in (self.first, self.last, self.centre))

    def _grow(self, first: int, last: int, centre: int, far: np.ndarray, size: float) -> int:
        """Add the node of order[first:last] around a point; ``far`` are their distances to it."""
        node, reach = len(self.first), float(far.max())
        self.first.append(first)
        self.last.append(last)
        self.centre.append(centre)
        self.radius.append(reach)
        self.children.append([])
        if last - first <= LEAF_ROWS or reach <= _SLACK:
            return node
        while size >= reach:
            size /= 2
        members = self.order[first:last].copy()
        nearest, owner, centres = far.copy(), np.zeros(len(members), int), [centre]
        while nearest.max() > size:  # new centres are further than the halved radius from all others
            new = int(nearest.argmax())
            point = self.points[members[new]][None]
            # a member can only change to the new centre if that is less than twice as far from its own
            between = _distances(self.points[centres], point)[:, 0]
            open_to = np.flatnonzero(2 * nearest + _SLACK > between[owner])
            apart = _distances(self.points[members[open_to]], point)[:, 0]
            closer = apart < nearest[open_to]
            nearest[open_to[closer]], owner[open_to[closer]] = apart[closer], len(centres)
            nearest[new], owner[new] = 0, len(centres)
            centres.append(int(members[new]))
            if len(centres) * CHILD_ROWS > len(members):  # scattered vectors: no ball around some of them rules out others
                return node
        sort = np.argsort(owner, kind="stable")
        self.order[first:last] = members[sort]
        cuts = np.searchsorted(owner[sort], np.arange(len(centres) + 1))
        for i, point in enumerate(centres):
            if cuts[i] < cuts[i + 1]:
                own = nearest[sort[cuts[i] : cuts[i + 1]]]
                self.children[node].append(self._grow(first + cuts[i], first + cuts[i + 1], point, own, size))
        return node

    def open(self, node: int) -> np.ndarray:
        """The node's children, or the node itself at the bottom."""
        return np.array(self.children[node] or [node])


def _find(parents: np.ndarray, i: int) -> int:
    while parents[i] != i:
        parents[i] = parents[parents[i]]
        i = parents[i]
    return i


def near_pairs(a: CoverTree, b: CoverTree, weight_a: np.ndarray, weight_b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Weighted link counts of the points of both trees, and links (a, b) that connect all linked ones.

    With ``a is b`` every pair is visited once and no point is paired with itself.
    """
    limit = np.sqrt(max(0.0, 2 - 2 * cosine))
    links_a, links_b = np.zeros(len(a.points), np.int64), np.zeros(len(b.points), np.int64)
    shift = 0 if a is b else len(a.points)
    parents, joined = np.arange(len(a.points) + len(b.points)), []

    def join(i: int, j: int) -> None:
        x, y = _find(parents, i), _find(parents, j + shift)
        if x != y:
            parents[max(x, y)] = min(x, y)
            joined.append((int(i), int(j)))

    def whole(x: int, y: int) -> None:
        rows, columns = a.order[a.first[x] : a.last[x]], b.order[b.first[y] : b.last[y]]
        links_a[rows] += weight_b[columns].sum()
        links_b[columns] += weight_a[rows].sum()
        for i in rows:
            join(i, columns[0])
        for j in columns:
            join(rows[0], j)

    def compare(x: int, y: int) -> None:
        rows, columns = a.order[a.first[x] : a.last[x]], b.order[b.first[y] : b.last[y]]
        near = _cosines(a.points[rows], b.points[columns]) >= cosine
        if a is b and x == y:
            near = np.triu(near, 1)
        if near.any():
            links_a[rows] += near @ weight_b[columns]
            links_b[columns] += weight_a[rows] @ near
            for i, j in zip(*np.nonzero(near)):
                join(rows[i], columns[j])

    centre_a, centre_b = a.points[a.centre], b.points[b.centre]
    radius_a, radius_b = np.array(a.radius), np.array(b.radius)
    pairs = [(0, 0)]
    while pairs:
        x, y = pairs.pop()
        left, right = a.open(x), b.open(y)
        apart = _distances(centre_a[left], centre_b[right])
        spread = radius_a[left][:, None] + radius_b[right]
        near = apart - spread <= limit + _SLACK
        if a is b and x == y:
            near = np.triu(near)
        for i, j in zip(*np.nonzero(near)):
            p, q = int(left[i]), int(right[j])
            if apart[i, j] + spread[i, j] < limit - _SLACK and not (a is b and p == q):
                whole(p, q)
            elif not a.children[p] and not b.children[q]:
                compare(p, q)
            else:
                pairs.append((p, q))
    return links_a, links_b, joined


def _blocks(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Vectors (node, label, v, copies) packed into blocks of near ones, with a covering ball."""
    centres = vectors.sparkSession.sparkContext.broadcast(pivots)  # a fixed number of vectors

    @F.arrow_udf("int")
    def region(vector: pa.Array, wanted: pa.Array) -> pa.Array:
        found = []
        for v, n in zip(vector, wanted):
            known = centres.value.get(len(v))
            found.append(0 if known is None else int(np.argmax(known[: n.as_py()] @ np.asarray(v.values, float))))
        return pa.array(found, pa.int32())

    def pack(table: pa.Table) -> pa.Table:
        rows = []
        nodes, copies = np.asarray(table["node"], np.int64), np.asarray(table["copies"], np.int64)
        points = np.array(table["v"].to_pylist(), float)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        for at in range(0, len(nodes), BLOCK_ROWS):
            part = slice(at, at + BLOCK_ROWS)
            centre = points[part].mean(axis=0)
            rows.append({
                "label": table["label"][0].as_py(), "width": points.shape[1], "block": int(nodes[part].min()), "nodes": nodes[part].tobytes(),
                "copies": copies[part].tobytes(), "tree": pickle.dumps(CoverTree(points[part])), "centre": centre.tolist(),
                "radius": float(np.linalg.norm(points[part] - centre, axis=1).max()),
            })
        return pa.Table.from_pylist(rows, schema)

    schema = pa.schema([("label", pa.string()), ("width", pa.int32()), ("block", pa.int64()), ("nodes", pa.binary()), ("copies", pa.binary()),
                        ("tree", pa.binary()), ("centre", pa.list_(pa.float64())), ("radius", pa.float64())])
    columns = "label string, width int, block long, nodes binary, copies binary, tree binary, centre array<double>, radius double"
    kind = ["label", "width"]
    sized = vectors.withColumn("width", F.size("v"))
    # as many regions as the label fills blocks, up to the number of pivots
    labels = sized.groupBy(*kind).agg(F.least(F.ceil(F.count("*") / BLOCK_ROWS), F.lit(PIVOTS)).cast("int").alias("regions"))
    placed = stored(sized.join(labels, kind).withColumn("region", region("v", "regions")), "vector-regions")
    # a region may hold most of a label: it is dealt out in parts of about a block each
    parts = placed.groupBy(*kind, "region").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    dealt = placed.join(parts, [*kind, "region"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    return dealt.groupBy(*kind, "region", "part").applyInArrow(pack, columns)


def near_duplicates(vectors: DataFrame, cosine: float = COSINE, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    n_links counts the other vectors linked directly; component_id is the
    smallest vec_id reachable, the row's own included; kept marks that one.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"), F.col(label).cast("string").alias("label"))
    good = usable(rows.where(F.col("label").isNotNull()), "v")
    distinct = good.groupBy("label", "v").agg(F.min("vec_id").alias("smallest"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")  # an id may be repeated, a node is not

    pivots: dict[int, np.ndarray] = {}
    for row in distinct.orderBy(F.xxhash64("smallest"), "label").limit(PIVOTS).collect():
        unit = np.array(row["v"]) / np.linalg.norm(row["v"])
        pivots[len(unit)] = np.vstack([pivots.get(len(unit), np.zeros((0, len(unit)))), unit])
    blocks = stored(_blocks(distinct, pivots), "vector-blocks")

    balls = blocks.select("label", "width", "block", "centre", "radius")
    other = balls.select("label", "width", *[F.col(c).alias(f"other_{c}") for c in ("block", "centre", "radius")])
    apart = F.sqrt(F.aggregate(F.zip_with("centre", "other_centre", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    limit = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-6
    meet = balls.join(other, ["label", "width"]).where("block <= other_block").where(apart <= F.col("radius") + F.col("other_radius") + limit)
    inside = ["nodes", "copies", "tree"]
    left = blocks.select("block", "width", *inside)
    right = blocks.select(F.col("block").alias("other_block"), *[F.col(c).alias(f"other_{c}") for c in inside])
    pairs = meet.select("block", "other_block").join(left, "block").join(right, "other_block")

    def traverse(table: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        nodes, copies = np.frombuffer(row["nodes"], np.int64), np.frombuffer(row["copies"], np.int64)
        other_nodes, other_copies = (np.frombuffer(row[f"other_{c}"], np.int64) for c in ("nodes", "copies"))
        a = b = pickle.loads(row["tree"])
        if row["block"] != row["other_block"]:
            b = pickle.loads(row["other_tree"])
        links_a, links_b, joined = near_pairs(a, b, copies, other_copies, cosine)
        counted = np.concatenate([nodes[links_a > 0], other_nodes[links_b > 0]])
        i, j = np.array(joined, int).reshape(-1, 2).T
        return pa.table({
            "u": np.concatenate([counted, nodes[i]]),
            "v": np.concatenate([counted, other_nodes[j]]),
            "n": np.concatenate([links_a[links_a > 0], links_b[links_b > 0], np.zeros(len(i), np.int64)]),
            "link": np.arange(len(counted) + len(i)) >= len(counted),
        })

    found = stored(pairs.groupBy("block", "other_block").applyInArrow(traverse, "u long, v long, n long, link boolean"), "vector-links")
    counts = found.where("not link").groupBy(F.col("u").alias("node")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("link").select("u", "v"))
    linked = distinct.join(counts, "node", "left").join(groups, "node", "left").where("copies > 1 or n is not null").select(
        "label", "v", "smallest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    ids = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    classes = linked.join(ids, "component").select("label", "v", "n_links", "component_id")
    return rows.join(classes, ["label", "v"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate class of every vector of the folder's ``embeddings`` table."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
