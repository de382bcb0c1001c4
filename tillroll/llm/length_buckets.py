"""Pack documents into training batches by optimal length buckets.

Documents of one bucket are padded to the bucket's upper length.  Dynamic
programming over the histogram of all lengths finds the bucket borders with the
least padding in total.  Within a bucket, documents fill batches up to a budget
of padded tokens.

Only the histogram reaches the driver.  Lengths are rounded up to multiples of
eight, of which n different ones need at least 4 n^2 tokens: the histogram grows
with the square root of the data at most.

Batches are full except for the last one of each bucket.  A bucket may hold a
third of all documents, so its rows are numbered in shares of bounded size, each
continuing where the share before it ends.

Null and empty texts have length 0 and are packed in the lowest bucket.  A
document longer than the budget gets a batch of its own.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.llm.token_counts import VOCABULARY, counter
from tillroll.sources.inputs import read_table

BUCKETS = 16
TOKEN_BUDGET = 65_536
#: Lengths are padded to multiples of this.
STEP = 8
SHARE_ROWS = 20_000


def _add_bucket(cost: list[int | None], before: list[int], lengths: list[int]) -> tuple[list[int | None], np.ndarray]:
    """Least cost of the first j + 1 lengths with one more bucket, and where that bucket starts, for each j.

    A bucket over lengths i to j costs (before[j + 1] - before[i]) * lengths[j].
    For a given i this is a line in lengths[j], and later lines fall faster, so
    the lower envelope of the lines is kept and walked along once.
    """
    lines: list[int] = []
    at, costs, starts = 0, [cost[0]], np.zeros(len(lengths), np.int64)
    for j, length in enumerate(lengths):
        if (new := cost[j]) is not None:
            while len(lines) - at > 1:
                a, b = lines[-2:]
                if (new - cost[a]) * (before[b] - before[a]) > (cost[b] - cost[a]) * (before[j] - before[a]):
                    break
                lines.pop()  # never the lowest
            lines.append(j)
        while at + 1 < len(lines) and cost[lines[at + 1]] - cost[lines[at]] <= (before[lines[at + 1]] - before[lines[at]]) * length:
            at += 1
        starts[j] = lines[at]
        costs.append(cost[lines[at]] + (before[j + 1] - before[lines[at]]) * length)
    return costs, starts


def bucket_borders(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padding.

    ``lengths`` are different and in order; the last is always a border.  Time
    and memory grow with their number times ``buckets``.
    """
    n = len(lengths)
    if not n:
        return []
    before = [0, *np.cumsum(counts).tolist()]
    cost: list[int | None] = [0, *[None] * n]  # padded tokens of the first i lengths in the buckets so far
    choices = []
    for _ in range(min(buckets, n)):
        cost, choice = _add_bucket(cost, before, lengths.tolist())
        choices.append(choice)
    borders, end = [], n
    for choice in reversed(choices):
        if end == 0:
            break
        borders.append(int(lengths[end - 1]))
        end = int(choice[end - 1])
    return borders[::-1]


def pack(docs: DataFrame, length: str, key: str, buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Add ``padded_length``, ``batch`` and ``place`` to every row of ``docs``.

    Rows with the same ``padded_length`` and ``batch`` (from 0) form one batch,
    in which ``place`` counts from 0.  A null length counts as 0.  Columns of
    ``docs`` with one of these names are replaced.  ``docs`` is read several times;
    store it first if it is costly.
    """
    length_or_0 = F.coalesce(F.col(length), F.lit(0)).cast("long")
    rounded = F.greatest(F.ceil(length_or_0 / STEP) * STEP, F.lit(STEP))
    histogram = sorted(docs.groupBy(rounded.alias("length")).count().collect())
    borders = bucket_borders(np.array([r["length"] for r in histogram]), np.array([r["count"] for r in histogram]), buckets)

    padded = F.array_min(F.filter(F.array(*[F.lit(b).cast("long") for b in borders]), lambda b: b >= rounded))
    if not borders:
        padded = F.lit(STEP).cast("long")  # of no row
    rows = sum(r["count"] for r in histogram)
    shares = max(1, -(-rows // SHARE_ROWS))
    dealt = docs.withColumns({"padded_length": padded, "_share": F.pmod(F.xxhash64(F.col(key)), F.lit(shares))})
    sizes = dealt.groupBy("padded_length", "_share").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("padded_length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("padded_length", "_share", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("padded_length", "_share").orderBy(F.xxhash64(F.col(key)), F.col(key))
    number = F.col("_start") + F.row_number().over(within) - 1
    room = F.greatest(F.floor(F.lit(budget) / F.col("padded_length")), F.lit(1))
    numbered = dealt.join(starts, ["padded_length", "_share"]).withColumn("_number", number)
    kept = [c for c in docs.columns if c not in ("padded_length", "batch", "place")]
    return numbered.select(
        *kept, "padded_length", F.floor(F.col("_number") / room).alias("batch"), (F.col("_number") % room).alias("place")
    )


def token_lengths(docs: DataFrame, vocabulary: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every text (null: 0)."""

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        count = counter(vocabulary)
        return pa.array((count(t.as_py() or "") for t in texts), pa.int64(), size=len(texts))

    return docs.withColumn(name, lengths(F.col(text)))


def packed_by_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, padded_length, batch, place) of every row of ``docs``."""
    counted = stored(token_lengths(docs.select("doc_id", "text"), vocabulary).drop("text"), "token-lengths")
    return pack(counted, "n_tokens", "doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training batch of every document of the folder's ``documents`` table."""
    return packed_by_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
