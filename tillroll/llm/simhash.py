"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has one bit for each bit of its shingles' hashes, set
where more than half of the shingles have it set.  Two documents are linked
when their fingerprints differ in at most ``radius`` bits.

**Finding the pairs.**  Each of the 64 bit positions gets a non-zero vector of
radius + 1 bits, dealt out evenly.  For every non-zero vector v there is a
table that keeps the positions whose vector has an odd product with v.  At most
``radius`` differing positions span a space too small to leave no orthogonal v,
so some table ignores all of them: every pair within the radius shares a bucket
of some table (Pagh, "CoveringLSH", 2016).  Nothing is missed by chance.

**Comparing them.**  Documents with equal fingerprints are folded into one row
first.  In a bucket of few fingerprints all pairs are compared.  A crowded
bucket is split further without loss: its members are linked exactly if
flipping up to half the radius in each leads to a common value, so they are
grouped by those values and never paired with each other.

Null or blank texts have the fingerprint zero and are linked like any other.
Repeated rows are linked to each other.  Rows that share an id but not a text are linked apart.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.storage import stored
from tillroll.sources.inputs import read_table

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
#: Fingerprints up to which the members of a bucket are compared pair by pair.
BUCKET_PAIRS = 16

_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text as an unsigned 64-bit number."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)]
    width = min(shingle_words, len(starts))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1 :])], np.uint64)
    counts = np.zeros((8, 8), np.int64)  # [bit within its byte, byte]
    for block in np.split(hashes, range(255, len(hashes), 255)):
        for bit in range(8):  # eight byte-wide counters side by side, none of which can overflow
            lanes = ((block >> np.uint64(bit)) & _LANES).sum(dtype=np.uint64)
            counts[bit] += np.frombuffer(int(lanes).to_bytes(8, "little"), np.uint8)
    bits = counts * 2 > len(hashes)
    return sum(1 << (8 * byte + bit) for bit, byte in zip(*np.nonzero(bits)))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) for every row, the fingerprint as a signed long with the same 64 bits."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = np.fromiter((fingerprint(x.as_py() or b"", shingle_words) for x in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which one, for any ``radius`` positions, leaves all of them out."""
    vectors = range(1, 1 << (radius + 1))
    dealt = [vectors[i % len(vectors)] for i in range(64)]
    return [sum(1 << i for i, w in enumerate(dealt) if (v & w).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(bits: int) -> list[int]:
    """Every 64-bit value with at most ``bits`` bits set."""
    return [_signed(sum(1 << i for i in chosen)) for n in range(bits + 1) for chosen in combinations(range(64), n)]


def near_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (u, v) that connect all ``distinct`` rows (node, fingerprint) within ``radius`` bits.

    Fingerprints must be distinct.  Every link is between fingerprints within
    the radius, or between two that a third one connects; no connection is lost.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("k"))
                       for i, m in enumerate(covering_masks(radius))])
    keyed = distinct.select("node", "fingerprint", F.explode(tables).alias("b")).select("node", "fingerprint", "b.t", "b.k")
    shared = keyed.groupBy("t", "k").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keyed.join(shared, ["t", "k"]), "simhash-buckets")

    few = members.where(F.col("n") <= BUCKET_PAIRS)
    other = few.select("t", "k", F.col("node").alias("v"), F.col("fingerprint").alias("f"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("f"))) <= radius
    pairs = few.join(other, ["t", "k"]).where((F.col("node") > F.col("v")) & near).select(F.col("node").alias("u"), "v")

    crowded = members.where(F.col("n") > BUCKET_PAIRS).select("node", "fingerprint").distinct()
    half = F.array(*[F.lit(x) for x in _flips(radius // 2)])
    reached = crowded.select("node", "fingerprint", F.explode(half).alias("x")).select(
        "node", F.col("fingerprint").bitwiseXOR(F.col("x")).alias("middle")
    )
    first = reached.groupBy("middle").agg(F.min("node").alias("v"), F.count("*").alias("n")).where("n > 1")
    through = reached.join(first, "middle").where("node > v").select(F.col("node").alias("u"), "v")
    return pairs.unionByName(through)


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest doc_id reachable over links, the row's own
    included.  ``radius`` must be even: crowded buckets are split half way.
    """
    if radius % 2:
        raise ValueError("the radius must be an even number of bits")
    prints = stored(fingerprints(docs, shingle_words, key, text), "simhash")
    seen = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    distinct = stored(seen.withColumn("node", F.col("fingerprint")), "simhash")  # ids may repeat, fingerprints do not
    groups = connected_components(near_links(distinct.select("node", "fingerprint"), radius))
    joined = stored(distinct.join(groups, "node", "left").where("copies > 1 or component is not null").select(
        "fingerprint", "least", F.coalesce("component", "node").alias("component")
    ), "simhash")
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = joined.join(least, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document of the folder's ``documents`` table."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
