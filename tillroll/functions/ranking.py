"""Positions in a total order, computed without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Here
rows are range-partitioned on the order (Spark samples the boundaries),
sorted within each partition and numbered by read position; each partition
then adds the row count of all partitions before it.  The offsets table has
one row per partition, so broadcasting it is safe at any data size.

The numbered rows are checkpointed (to the session's checkpoint folder)
before their partition sizes are counted: two separately planned range
shuffles may sample different boundaries, so the sizes and the rows must
come from the same stored numbering.  A lost executor then re-reads the
checkpoint instead of renumbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.catalog import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def ordered_positions(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the 1-based position of each row in ``order``.

    ``order`` should be a total order on the rows (break ties explicitly);
    the positions are then a permutation of 1..n and deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
        "_id", F.monotonically_increasing_id()
    )
    numbered = numbered.select(
        *df.columns,
        F.shiftright("_id", _LOCAL_BITS).alias("_part"),
        (F.col("_id").bitwiseAND((1 << _LOCAL_BITS) - 1) + 1).alias("_local"),
    ).checkpoint()
    sizes = numbered.groupBy("_part").agg(F.max("_local").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias(name)
    )


def exact_percentiles(df: DataFrame, value: str, tiebreak: list[str], probabilities: list[float]) -> DataFrame:
    """One row with the continuous percentile of ``value`` for each probability
    (columns ``p0``, ``p1``, ...): linear interpolation between the order
    statistics at position p * (n - 1), as SQL's percentile_cont.

    Exact, and no task ever holds more than one range partition of values;
    ``tiebreak`` columns spread equal values over partitions.  NULL values
    are ignored; with no values every percentile is NULL.
    """
    values = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"), *tiebreak)
    ranked = ordered_positions(values, [F.col("_v").asc(), *[F.col(c).asc_nulls_last() for c in tiebreak]], "_pos")
    n = ranked.agg(F.count(F.lit(1))).scalar()
    wanted = []
    for p in probabilities:
        h = F.lit(p) * (n - 1)
        wanted.append((F.floor(h) + 1, F.ceil(h) + 1, h - F.floor(h)))
    needed = F.lit(False)
    for lo, hi, _ in wanted:
        needed = needed | (F.col("_pos") == lo) | (F.col("_pos") == hi)
    columns = []
    for i, (lo, hi, frac) in enumerate(wanted):
        columns += [
            F.when(F.col("_pos") == lo, F.col("_v")).alias(f"_lo{i}"),
            F.when(F.col("_pos") == hi, F.col("_v")).alias(f"_hi{i}"),
            frac.alias(f"_frac{i}"),
        ]
    picked = ranked.where(needed).select(*columns)
    aggregates = []
    for i in range(len(wanted)):
        v_lo, v_hi = F.max(f"_lo{i}"), F.max(f"_hi{i}")
        aggregates.append((v_lo + F.max(f"_frac{i}") * (v_hi - v_lo)).alias(f"p{i}"))
    return picked.agg(*aggregates)
