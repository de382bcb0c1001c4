"""Tell rows whose key occurs once from those that share it, without moving whole rows.

Most keys occur once.  Only a 64-bit mark of each key is shuffled to find the
others; whole rows are then compared among those alone.  Keys that share a mark
by chance are compared too, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.catalog import checkpoint_root

#: Up to so many marks are sent to every worker, some 30 bytes each; with more, all rows are compared.
MOST_SENT_MARKS = 5_000_000

#: The same for whole keys, which take more room.
MOST_SENT_KEYS = 1_000_000

_MARK = "_mark"


def sent_if_few(keys: DataFrame) -> DataFrame:
    """Stored ``keys`` to join with: a few are sent to every worker, so that the rows they are looked up in stay in place."""
    return F.broadcast(keys) if keys.count() <= MOST_SENT_KEYS else keys


def split_repeated(rows: DataFrame, mark: Column) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``mark`` no other row has, all others).  A NULL mark counts as one that no other row has."""
    checkpoint_root(rows.sparkSession)
    marked = rows.withColumn(_MARK, mark)
    shared = marked.where(F.col(_MARK).isNotNull()).groupBy(_MARK).count().where("count > 1").select(_MARK).checkpoint()
    if shared.count() > MOST_SENT_MARKS:
        return marked.where(F.col(_MARK).isNull()).drop(_MARK), marked.where(F.col(_MARK).isNotNull()).drop(_MARK)
    shared = F.broadcast(shared)
    return marked.join(shared, _MARK, "left_anti").drop(_MARK), marked.join(shared, _MARK, "left_semi").drop(_MARK)


def without(table: DataFrame, gone: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``table`` whose ``key`` is not in ``gone``.

    Keys are compared first, without the other columns, so that whole rows are
    only joined with those keys of ``gone`` that the table holds.
    """
    checkpoint_root(table.sparkSession)
    held = table.select(*key).join(gone.select(*key), key, "left_semi").distinct().checkpoint()
    return table.join(sent_if_few(held), key, "left_anti").select(*table.columns)
