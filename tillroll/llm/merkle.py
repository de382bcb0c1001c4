"""Merkle manifest of a dataset: one root digest, and for every row the proof that ties it to the root.

A row's leaf is the digest of its fields.  Leaves are ordered by key within
their group (such as a source).  While several nodes remain, every three
consecutive ones become their joint digest; the last run may be shorter.  What
remains is the group's subroot, and the subroots, ordered by group, are reduced
to the root in the same way.  Whoever holds the root can check one row with its
proof alone: the siblings that its leaf meets on the way up.

**How it is computed.**  A tree is cut into superblocks of 3^7 consecutive
leaves.  Each superblock is reduced to one node, and these few nodes form a
tree of their own, cut and reduced in the same way until one superblock holds
what is left.  On the way back the leaves of a superblock and the outer nodes
that their proofs need are cogrouped: one task finishes the local reduction,
joins the local with the outer part of each proof and folds it.  No task ever
holds more than one superblock, however large a group is.

Null fields count as "-".  A null group is a group and comes first; rows with a
null or repeated key are leaves too, ordered by their digest.  Equal rows get
the proofs of neighbouring places.  An empty table gives an empty result.
Other columns of the table are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import ordered_positions
from tillroll.llm.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_IN = 3
#: Levels that one task reduces; a superblock has FAN_IN ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 7


def row_digest(fields: Iterable[Column]) -> Column:
    """SHA-256 (lowercase hex) of the fields, each as its UTF-8 length, ":" and its value, or "-" if null."""
    parts = []
    for field in fields:
        value = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def joint_digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str], levels: int | None) -> tuple[str, list[list[str]]]:
    """Reduce consecutive ``nodes`` by ``levels`` (None: until one is left).

    Returns the top node and for each node its path: the siblings to its left
    and to its right, in turn, for every level.
    """
    paths: list[list[str]] = [[] for _ in nodes]
    width, level = 1, 0  # leaves under one node
    while len(nodes) > 1 if levels is None else level < levels:
        runs = [nodes[i : i + FAN_IN] for i in range(0, len(nodes), FAN_IN)]
        for i in range(len(nodes)):
            run, place = runs[i // FAN_IN], i % FAN_IN
            step = ["".join(run[:place]), "".join(run[place + 1 :])]
            for path in paths[i * width : (i + 1) * width]:
                path += step
        nodes, width, level = [joint_digest(run) for run in runs], width * FAN_IN, level + 1
    return nodes[0], paths


def fold(leaf: str, path: Iterable[str]) -> str:
    """The top node that ``leaf`` and its path lead to."""
    steps = iter(path)
    for left, right in zip(steps, steps):
        leaf = joint_digest((left, leaf, right))
    return leaf


def _levels(rows: pd.DataFrame, block_levels: int) -> int | None:
    """A tree of several superblocks reduces each of them by the same number of levels."""
    return block_levels if rows["leaves"].iloc[0] > FAN_IN**block_levels else None


def _reduced(nodes: DataFrame, block_levels: int) -> DataFrame:
    """One node for each superblock of ``nodes`` (tree, place from 0, node, leaves: the tree's number of nodes)."""
    size = FAN_IN**block_levels

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        top, _ = climb(rows["node"].tolist(), _levels(rows, block_levels))
        first = rows.iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["place"] // size], "node": [top], "leaves": [-(-first["leaves"] // size)]})

    blocks = nodes.select("tree", "place", "node", "leaves", F.expr(f"place div {size}").alias("block")).groupBy("tree", "block")
    return blocks.applyInPandas(reduce, "tree long, place long, node string, leaves long")


def _paths(nodes: DataFrame, block_levels: int) -> DataFrame:
    """(tree, place, path, top) of every node: its siblings up to the top of its tree, and that top."""
    size = FAN_IN**block_levels
    largest = nodes.agg(F.max("leaves")).first()[0] or 0
    cut = F.expr(f"place div {size}")
    if largest <= size:
        outer = nodes.select("tree", F.lit(0).cast("long").alias("place"), F.array().cast("array<string>").alias("path"),
                             F.lit(None).cast("string").alias("top")).distinct()
    else:
        outer = _paths(stored(_reduced(nodes, block_levels), "merkle-nodes"), block_levels)

    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        top, paths = climb(rows["node"].tolist(), _levels(rows, block_levels))
        rest, highest = list(above["path"].iloc[0]), above["top"].iloc[0]
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "path": [p + rest for p in paths], "top": highest or top})

    blocks = nodes.withColumn("block", cut).groupBy("tree", "block")
    return blocks.cogroup(outer.withColumnRenamed("place", "block").groupBy("tree", "block")).applyInPandas(
        finish, "tree long, place long, path array<string>, top string"
    )


def manifest(
    docs: DataFrame, fields: Iterable[str] = FIELDS, key: str = "doc_id", group: str = "source",
    received: dict[str, str] | None = None, block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """(key, leaf, subroot, root, proof_sha256, folded_root, verified) of every row of ``docs``.

    ``received`` names, for fields that have been sent elsewhere and back, the
    column with the value as it came back.  folded_root is the root that the row
    as received leads to with its proof, and verified tells whether it is the
    dataset's.  proof_sha256 is the digest of the proof's siblings, from the
    leaf upwards and from left to right.
    """
    size, came_back = FAN_IN**block_levels, received or {}
    leaf = row_digest(F.col(f) for f in fields)
    again = row_digest(F.col(came_back.get(f, f)) for f in fields) if came_back else leaf
    leaves = stored(docs.select(F.col(key).alias("key"), F.col(group).alias("member"), leaf.alias("leaf"), again.alias("again")), "merkle-leaves")

    numbered = stored(ordered_positions(leaves, [F.col("member").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf"), F.col("again")], "at"), "merkle-leaves")
    sizes = numbered.groupBy("member").agg(F.min("at").alias("first"), F.count("*").alias("leaves"))
    trees = stored(ordered_positions(sizes, [F.col("first")], "tree"), "merkle-groups")
    nodes = numbered.join(trees.withColumnRenamed("member", "of"), F.col("member").eqNullSafe(F.col("of"))).select(
        "key", "leaf", "again", "tree", "leaves", (F.col("at") - F.col("first")).alias("place"), F.col("leaf").alias("node")
    )

    blocks = stored(_reduced(nodes, block_levels), "merkle-nodes")
    inner = stored(_paths(blocks, block_levels), "merkle-paths")
    groups = trees.agg(F.count("*")).first()[0]
    subroots = inner.where("place = 0").select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.col("top").alias("node"), F.lit(groups).cast("long").alias("leaves")
    )
    upper = _paths(stored(subroots, "merkle-nodes"), block_levels).select((F.col("place") + 1).alias("tree"), F.col("path").alias("upper"), F.col("top").alias("root"))
    outer = inner.join(upper, "tree").select("tree", F.col("place").alias("block"), F.concat("path", "upper").alias("path"), F.col("top").alias("subroot"), "root")

    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("place"), above.iloc[0]
        _, paths = climb(rows["leaf"].tolist(), _levels(rows, block_levels))
        rest = list(above["path"])
        proofs = [path + rest for path in paths]
        folded = [fold(node, proof) for node, proof in zip(rows["again"], proofs)]
        return pd.DataFrame({
            "key": rows["key"], "leaf": rows["leaf"], "subroot": above["subroot"], "root": above["root"],
            "proof_sha256": [joint_digest(p) for p in proofs], "folded_root": folded, "verified": [f == above["root"] for f in folded],
        })

    kind = leaves.schema["key"].dataType.simpleString()
    cogrouped = nodes.withColumn("block", F.expr(f"place div {size}")).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
    return cogrouped.applyInPandas(
        finish, f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    ).withColumnRenamed("key", key)
