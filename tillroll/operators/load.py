"""Keyed raw tables built from delivered rows.

Delivered rows are applied in delivery order (arrival time, then file name,
then row number in the file); a row replaces the current row with the same
key and nothing is deleted.  Keys compare exactly as sent: case and blanks
count.  A row with a NULL key part never matches anything and is always kept.

Only keys that were delivered several times are compared; all other rows stay
where they were read.  Picking the latest row per key is an aggregation
(``max_by``), not a window, so Spark combines rows map-side before the shuffle
and a key holding a large share of the rows cannot pile up in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import build_time
from tillroll.functions.repeated import sent_if_few, split_repeated
from tillroll.schemas import (
    DELIVERY_ORDER,
    LINE_KEY,
    ORDER_LINE_COLUMNS,
    ORDER_LINE_TEXT_LENGTHS,
    TARGET_COLUMNS,
    TARGET_KEY,
    TARGET_TEXT_LENGTHS,
)
from tillroll.sources.catalog import COMPRESSION, stored

RAW_LINE_COLUMNS = ORDER_LINE_COLUMNS + ["source_file", "file_row_number", "loaded_at"]
RAW_TARGET_COLUMNS = TARGET_COLUMNS + ["source_file", "file_row_number", "loaded_at"]


class SchemaMismatch(ValueError):
    """A batch's columns or types differ from the table it should go into."""


def check_text_lengths(df: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """Fail the job on any text value longer than its declared length.

    The check runs inside the same projection that carries the rows, so it
    costs no extra pass over the data.
    """
    where = F.concat_ws(":", F.col("source_file"), F.col("file_row_number").cast("string")) if {
        "source_file",
        "file_row_number",
    } <= set(df.columns) else F.lit("?")
    cols = []
    for name in df.columns:
        if name in lengths:
            n = lengths[name]
            cols.append(
                F.when(
                    F.length(name) > n,
                    F.raise_error(F.concat(F.lit(f"{name} longer than {n} characters at "), where)),
                )
                .otherwise(F.col(name))
                .alias(name)
            )
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def has_key(cols: list[str]) -> Column:
    """True where no part of the key is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Keep the last row per fully non-NULL key in ``order``; keep every NULL-key row.

    Ties on ``order`` only happen between identical copies of a file row, so
    the result is deterministic.
    """
    payload = [c for c in df.columns if c not in key]
    kept, several = split_repeated(df, F.when(has_key(key), F.xxhash64(*key)))
    latest = several.groupBy(*key).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest")).select(*key, "_latest.*")
    return kept.unionByName(latest.select(*df.columns))


def _raw_table(delivered: DataFrame, key: list[str], columns: list[str], lengths: dict[str, int], run_ts) -> DataFrame:
    checked = check_text_lengths(delivered.select(*[c for c in columns if c != "loaded_at"], "delivered_at"), lengths)
    latest = latest_per_key(checked, key, DELIVERY_ORDER)
    return latest.withColumn("loaded_at", build_time(run_ts)).select(*columns)


def load_order_lines(delivered: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Raw line table: one row per distinct non-NULL line_id (its latest delivery),
    plus every row with a NULL line_id.  Values are kept exactly as delivered;
    ``loaded_at`` is the load time.  Over-long text fails the job."""
    return _raw_table(delivered, LINE_KEY, RAW_LINE_COLUMNS, ORDER_LINE_TEXT_LENGTHS, run_ts)


def load_sales_targets(delivered: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Raw target table keyed by (category, target_date, segment) as sent."""
    return _raw_table(delivered, TARGET_KEY, RAW_TARGET_COLUMNS, TARGET_TEXT_LENGTHS, run_ts)


def require_same_schema(table: DataFrame, batch: DataFrame) -> None:
    """Raise :class:`SchemaMismatch` naming the difference; nullability is ignored."""
    have = {f.name: f.dataType for f in table.schema.fields}
    got = {f.name: f.dataType for f in batch.schema.fields}
    problems = []
    for name in got.keys() - have.keys():
        problems.append(f"new column {name} {got[name].simpleString()}")
    for name in have.keys() - got.keys():
        problems.append(f"missing column {name} {have[name].simpleString()}")
    for name in have.keys() & got.keys():
        if have[name] != got[name]:
            problems.append(f"column {name} is {got[name].simpleString()}, table has {have[name].simpleString()}")
    if problems:
        raise SchemaMismatch("batch does not match the table: " + "; ".join(sorted(problems)))


def upsert(
    table: DataFrame,
    batch: DataFrame,
    key: list[str],
    lengths: dict[str, int] | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Merge delivered rows into a keyed raw table: replace matches, insert the rest.

    ``batch`` holds delivered rows (with ``delivered_at``); within it only the
    latest row per key counts.  Its columns, apart from ``delivered_at`` and
    with ``loaded_at`` added, must match the table's, else the merge is
    refused before anything is read.  Rows of the table whose key appears in
    the batch are replaced; rows with a NULL key part are all kept.  The batch's
    rows are worked out and stored once; unless they are very many, the table's
    rows then stay where they are.
    """
    shaped = batch.drop("delivered_at").withColumn("loaded_at", F.lit(None).cast("timestamp"))
    require_same_schema(table, shaped)
    checked = check_text_lengths(batch, lengths or {})
    latest = latest_per_key(checked, key, DELIVERY_ORDER)
    incoming = stored(latest.withColumn("loaded_at", build_time(run_ts)).select(*table.columns), "upserts", COMPRESSION)
    keys = incoming.where(has_key(key)).select(*key)
    return table.join(sent_if_few(keys), on=key, how="left_anti").select(*table.columns).unionByName(incoming)


def upsert_order_lines(table: DataFrame, batch: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return upsert(table, batch, LINE_KEY, ORDER_LINE_TEXT_LENGTHS, run_ts)


def upsert_sales_targets(table: DataFrame, batch: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return upsert(table, batch, TARGET_KEY, TARGET_TEXT_LENGTHS, run_ts)


def high_water_filter(batch: DataFrame, loaded: DataFrame, column: str = "delivered_at") -> DataFrame:
    """Rows of ``batch`` newer than the latest ``column`` value already in ``loaded``.

    The mark is a scalar subquery that Spark evaluates once.  When nothing was
    loaded before (no mark), every row passes.
    """
    mark = loaded.agg(F.max(column)).scalar()
    return batch.where(F.coalesce(F.col(column) > mark, mark.isNull()))
