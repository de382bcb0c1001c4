"""Near-duplicates and nearest neighbours against comparisons of all pairs."""

import random
from itertools import combinations

import numpy as np
import xxhash

from tillroll.llm import components, cover_tree, rotated_codes, simhash


def classes(near, ids):
    """Smallest id reachable in a matrix of links."""
    found = np.array(ids)
    near = near | np.eye(len(ids), dtype=bool)
    while not ((smallest := np.array([found[row].min() for row in near])) == found).all():
        found = smallest
    return found.tolist()


def test_components(spark):
    links = [(1, 2), (2, 3), (3, 3), (9, 8), (8, 7), (20, 21), (21, 20), (5, 5), *[(i, i + 1) for i in range(100, 130)]]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7, 20: 20, 21: 20, **{i: 100 for i in range(100, 131)}}
    assert components.connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_fingerprint_bits():
    text = "One two  three\tfour two THREE four two three four"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(b" \n") == 0


def test_some_mask_ignores_any_two_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i, j in combinations(range(64), 2))


def test_links_equal_all_pairs_in_small_and_crowded_buckets(spark):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(40)}
    crowd = draw.getrandbits(64)
    prints |= {crowd ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(60)}
    prints |= {p ^ (1 << draw.randrange(64)) for p in list(prints)[:20]}
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    found = {r["node"]: r["component"] for r in components.connected_components(simhash.near_links(rows)).collect()}
    near = np.array([[(p ^ q).bit_count() <= 2 for q in prints] for p in prints])
    assert [found.get(i, i) for i in range(len(prints))] == classes(near, list(range(len(prints))))


def test_documents_with_odd_texts(spark):
    rows = [(5, None), (3, ""), (9, "a b c d"), (7, "A  b c d"), (7, "A  b c d"), (1, "quite another text with words"), (2, "word " * 30_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fingerprint int")
    found = sorted((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert found == [(1, 1), (2, 2), (3, 3), (5, 3), (7, 7), (7, 7), (9, 7)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_an_id_shared_by_two_texts_joins_nothing(spark):
    rows = [(7, "one text of its own"), (9, "one text of its own"), (7, "quite another line here"), (8, "quite another line here"), (3, "a third one stands alone")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(3, 3), (7, 7), (7, 7), (8, 7), (9, 7)]
    prints = {r["doc_id"]: r["fingerprint"] for r in found}
    assert prints[8] != prints[9]
    lone = simhash.near_duplicates(spark.createDataFrame([*rows[:2], (7, "quite another line here"), (2, "quite another line here")], "doc_id long, text string"))
    assert sorted((r["doc_id"], r["component_id"]) for r in lone.collect()) == [(2, 2), (7, 2), (7, 7), (9, 7)]


def vectors_with_odd_rows(n=300, size=12):
    draw = np.random.default_rng(6)
    points = draw.normal(size=(n, size))
    points[100:160] = points[0] + 0.05 * draw.normal(size=(60, size))
    points[200:220] = points[7]
    rows = [(i, p.astype(np.float32).tolist(), i % 2) for i, p in enumerate(points)]
    return rows, [(900, None, 1), (901, [0.0] * size, 1), (902, [float("nan")] * size, 1), (903, [None] * size, 0), (904, [1.0], 0), (905, rows[0][1], None)]


def test_cover_trees_count_all_pairs():
    draw = np.random.default_rng(7)
    for size in (2, 3, 8):
        points = draw.normal(size=(500, size))
        points[200:300] = points[0] + 0.01 * draw.normal(size=(100, size))
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        weights = draw.integers(1, 4, 500)
        a, b = cover_tree.CoverTree(points[:300]), cover_tree.CoverTree(points[300:])
        near = points @ points.T >= 0.93
        np.fill_diagonal(near, False)
        links_a, links_b, _ = cover_tree.near_pairs(a, b, weights[:300], weights[300:], 0.93)
        assert (links_a == near[:300, 300:] @ weights[300:]).all() and (links_b == weights[:300] @ near[:300, 300:]).all()
        links_a, links_b, _ = cover_tree.near_pairs(a, a, weights[:300], weights[:300], 0.93)
        assert (links_a + links_b == near[:300, :300] @ weights[:300]).all()


def test_cover_trees_measure_less_than_all_pairs(monkeypatch):
    draw, measured = np.random.default_rng(8), []
    plain = cover_tree._cosines
    monkeypatch.setattr(cover_tree, "_cosines", lambda a, b: measured.append(len(a) * len(b)) or plain(a, b))
    points = np.repeat(draw.normal(size=(40, 32)), 50, axis=0) + 0.05 * draw.normal(size=(2000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree, ones = cover_tree.CoverTree(points), np.ones(2000, int)
    links_a, links_b, _ = cover_tree.near_pairs(tree, tree, ones, ones, 0.93)
    assert (links_a + links_b == (plain(points, points) >= 0.93).sum(axis=1) - 1).all()
    assert sum(measured) < 2000 * 1999 / 2 / 4  # building the tree included


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK_ROWS", 40)
    good, odd = vectors_with_odd_rows()
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in cover_tree.near_duplicates(table).collect()}
    points = np.array([v for _, v, _ in good], float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([label for *_, label in good])
    near = (points @ points.T >= 0.93) & (labels[:, None] == labels)
    group = classes(near, list(range(len(good))))
    assert [found[i] for i in range(len(good))] == [(int(near[i].sum()) - 1, group[i], group[i] == i) for i in range(len(good))]
    assert all(found[i] == (0, i, True) for i, *_ in odd)
    assert cover_tree.near_duplicates(table.limit(0)).count() == 0


def test_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(rotated_codes, "VECTOR_BLOCK", 64)
    good, odd = vectors_with_odd_rows()
    table = spark.createDataFrame(good + odd[:-1], "vec_id long, embedding array<float>, label int")
    rows = rotated_codes.nearest(table.where("vec_id % 20 = 0"), table, k=5).orderBy("query_id", "rank").collect()
    points = np.array([v for _, v, _ in good], float)
    for query in range(0, len(good), 20):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        expected = np.lexsort((np.arange(len(far)), far))[:5]
        assert [r["vec_id"] for r in rows if r["query_id"] == query] == expected.tolist()
        assert np.allclose([r["score"] for r in rows if r["query_id"] == query], far[expected], atol=0)
    few = rotated_codes.nearest(table.where("vec_id = 0"), table.where("vec_id < 3"))
    assert few.count() == 2 and rotated_codes.nearest(table.limit(0), table).count() == 0


def test_repeated_vector_ids(spark):
    rows = [(5, [1.0, 0.0], "a"), (5, [0.0, 1.0], "a"), (3, [1.0, 0.01], "a"), (9, [0.01, 1.0], "a"), (9, [0.01, 1.0], "a"), (4, [1.0, 0.0], "b")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    found = sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in cover_tree.near_duplicates(table).collect())
    assert found == [(3, 1, 3), (4, 0, 4), (5, 1, 3), (5, 2, 5), (9, 2, 5), (9, 2, 5)]
    asked = table.where("vec_id = 4")
    near = rotated_codes.nearest(asked.unionByName(asked), table, k=3).orderBy("rank").collect()
    assert [r["vec_id"] for r in near] == [5, 3, 9]
