"""Nearest neighbours by randomly rotated one-bit codes.

Every vector is centred, scaled to length one, rotated by one random rotation
and reduced to the signs of its coordinates, packed to bits.  From the bits, the
vector's distance to the centre and the share of it that the signs keep, the
inner product with a rotated query is estimated together with a bound on its
error (Gao and Long, "RaBitQ", 2024).

A query keeps its k best exact distances so far.  Only vectors whose lower bound
reaches below the k-th are measured exactly, so the bits decide what is read in
full and the results carry exact distances.

Queries and vectors are packed into blocks; every block of queries meets every
block of vectors.  Each task holds one pair of blocks, and returns k rows for
each query and run of blocks; Spark merges these per query.

Vectors that are null, all zeros, or hold null or non-finite components take no
part.  Vectors of different lengths are never compared.  Ties go to the smaller
id.  A query finds all other vectors if there are fewer than k.  A repeated query
row is asked once; a repeated vector is found as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.sources.inputs import read_table

NEIGHBOURS = 10
VECTOR_BLOCK, QUERY_BLOCK = 8192, 256
#: Width of the error bound in standard deviations of the estimate.
BOUND = 4.0
SEED = 7


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null or all zeros and has only finite components."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & finite & F.exists(v, lambda x: x != 0))


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, distance to the centre, and the cosine between each vector and its signs."""
    moved = (vectors - centre) @ turn
    far = np.linalg.norm(moved, axis=1)
    kept = np.abs(moved).sum(axis=1) / np.maximum(far, 1e-300) / np.sqrt(vectors.shape[1])
    return np.packbits(moved > 0, axis=1), far, kept


def distance_bounds(query: np.ndarray, codes: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Estimated squared distance of a centred, rotated query to each code, and the error's bound."""
    bits, far, kept = codes
    size = len(query)
    length = np.linalg.norm(query)
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32)
    products = (2 * (signs @ query.astype(np.float32)) - query.sum()) / np.sqrt(size)
    safe = np.maximum(kept, 1e-6)
    error = length * np.sqrt(np.maximum(1 - safe**2, 0)) / safe * BOUND / np.sqrt(max(size - 1, 1))
    return far**2 + length**2 - 2 * far * products / safe, 2 * far * error + 1e-5 * (far**2 + length**2)


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors packed into rows of at most ``size``: ids, components as doubles, and their number."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            offsets = np.asarray(batch.column(1).offsets)
            values = np.asarray(batch.column(1).flatten(), np.float64)
            offsets = offsets - offsets[0]
            lengths = np.diff(offsets)
            for width in np.unique(lengths):
                rows = np.flatnonzero(lengths == width)
                for at in range(0, len(rows), size):
                    part = rows[at : at + size]
                    cells = offsets[part][:, None] + np.arange(width)
                    yield pa.RecordBatch.from_pydict(
                        {"width": pa.array([width], pa.int32()), "ids": [ids[part].tobytes()], "vectors": [values[cells].tobytes()]}
                    )

    return vectors.mapInArrow(pack, "width int, ids binary, vectors binary")


def _open(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float64).reshape(-1, width)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest ``vectors`` of every query.

    score is the Euclidean distance in double precision.  A vector with the
    query's own id is no candidate.
    """
    asked, held = (usable(x, vector).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")) for x in (queries, vectors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # of each query that this task meets
        turns: dict[int, np.ndarray] = {}
        coded: tuple = (None, None, None)
        for batch in batches:
            for row in batch.to_pylist():
                if row["width"] != row["q_width"]:
                    continue
                width = row["width"]
                turn = turns.setdefault(width, rotation(width))
                ids, held = _open(row["ids"], row["vectors"], width)
                if coded[0] != row["ids"]:
                    centre = held.mean(axis=0)
                    coded = (row["ids"], centre, encode(held, centre, turn))
                for query_id, query in zip(*_open(row["q_ids"], row["q_vectors"], width)):
                    found_ids, found = best.get(query_id, (np.zeros(0, np.int64), np.zeros(0)))
                    estimate, error = distance_bounds((query - coded[1]) @ turn, coded[2])
                    limit = found[-1] ** 2 if len(found) == k else np.inf
                    if len(estimate) > k:  # one more, as the query itself may be among them
                        limit = min(limit, np.partition(estimate + error, k)[k])
                    near = np.flatnonzero((estimate - error <= limit) & (ids != query_id))
                    exact = np.sqrt(((held[near] - query) ** 2).sum(axis=1))
                    found_ids, found = np.concatenate([found_ids, ids[near]]), np.concatenate([found, exact])
                    order = np.lexsort((found_ids, found))[:k]
                    best[query_id] = found_ids[order], found[order]
            if len(best) > 64 * QUERY_BLOCK:
                yield _rows(best)
                best = {}
        yield _rows(best)

    def _rows(best: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        counts = [len(ids) for ids, _ in best.values()]
        parts = list(best.values()) or [(np.zeros(0, np.int64), np.zeros(0))]
        return pa.RecordBatch.from_pydict({
            "query_id": pa.array(np.repeat(np.array(list(best), np.int64), counts)),
            "vec_id": pa.array(np.concatenate([p[0] for p in parts])),
            "score": pa.array(np.concatenate([p[1] for p in parts])),
        })

    asked_blocks = stored(_blocks(asked.distinct(), QUERY_BLOCK), "query-blocks").toDF("q_width", "q_ids", "q_vectors")
    pairs = _blocks(held, VECTOR_BLOCK).crossJoin(asked_blocks)  # of blocks, not of rows
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one of the folder's ``embeddings`` table."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)
