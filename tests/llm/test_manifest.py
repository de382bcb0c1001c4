"""Merkle manifests against a tree built level by level in plain Python."""

from collections import defaultdict
from hashlib import sha256

import pytest

from tillroll.llm import merkle


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Top node and the siblings of every leaf, level by level."""
    found = [[] for _ in leaves]
    at, nodes = list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for leaf, place in enumerate(at):
            found[leaf] += [x for i, x in enumerate(runs[place // 3]) if i != place % 3]
        at, nodes = [i // 3 for i in at], [digest(run) for run in runs]
    return nodes[0], found


def plain_leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def documents(n):
    """Made-up rows: a large source, a few small ones, nulls in every column."""
    rows = [(i, None if i % 17 == 3 else f"s{'é' * (i % 4)}" if i % 3 else "hot", None if i % 5 == 0 else "fr", i * 7, f"text é {i}\nline") for i in range(n)]
    return rows + [(None, "hot", None, None, None), (n, "alone", "en", 0, ""), (n + 1, "", "en", None, None)]


@pytest.mark.parametrize("block_levels, n", [(1, 60), (2, 200), (7, 200)])
def test_manifest_equals_plain_tree(spark, block_levels, n):
    rows = documents(n)
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").selectExpr("*", "1 as leaf", "upper(text) as again")
    found = merkle.manifest(table, received={"text": "again"}, block_levels=block_levels).collect()

    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        members = sorted(sources[source], key=lambda r: (r[0] is not None, r[0] or 0))
        trees[source] = members, *plain_tree([plain_leaf(r) for r in members])
    root, upper = plain_tree([trees[s][1] for s in order])
    expected = {}
    for source, above in zip(order, upper):
        members, subroot, paths = trees[source]
        expected |= {r[0]: (plain_leaf(r), subroot, root, digest(path + above)) for r, path in zip(members, paths)}
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found} == expected
    assert len(found) == len(rows)
    unchanged = {r[0] for r in rows if r[4] in (None, "")}
    assert {r["doc_id"] for r in found if r["verified"]} == unchanged
    assert all(r["verified"] == (r["folded_root"] == root) for r in found)


def test_repeated_rows_and_empty_table(spark):
    row = (1, "a", "en", 3, "abc")
    table = spark.createDataFrame([row, row, (2, "b", None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    found = merkle.manifest(table).collect()
    pair = digest([plain_leaf(row)] * 2)
    assert sorted(r["subroot"] for r in found) == sorted([pair, pair, plain_leaf((2, "b", None, None, None))])
    assert all(r["verified"] and r["root"] == digest([pair, plain_leaf((2, "b", None, None, None))]) for r in found)
    assert merkle.manifest(table.limit(0)).count() == 0
