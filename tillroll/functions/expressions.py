"""Scalar and aggregate expressions with the mart's rounding and NULL rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """A boolean that is false, never NULL, when its input is unknown."""
    return F.coalesce(condition, F.lit(False))


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other blanks stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def upper_trim(col: Column | str) -> Column:
    """Trim spaces, then upper-case by Unicode rules."""
    return F.upper(trim_spaces(col))


def decimal_ratio(
    numerator: Column, denominator: Column, places: int = 2, precision: int = 15, scale_by: int = 1
) -> Column:
    """scale_by * numerator / denominator, exact, rounded half away from zero.

    Spark divides decimals exactly to at least six places and rounds with
    HALF_UP, which is half away from zero.  A zero divisor gives NULL instead
    of an error.
    """
    num = numerator * F.lit(scale_by).cast(f"decimal({len(str(scale_by))},0)") if scale_by != 1 else numerator
    return F.round(F.try_divide(num, denominator), places).cast(f"decimal({precision},{places})")


def exact_decimal_ratio(numerator: Column, denominator: Column, places: int = 2, times: int = 1) -> Column:
    """times * numerator / denominator of two sums, rounded once, half away from zero.

    Decimal division keeps only the digits its type has room for; here the
    remainder decides.  A zero denominator gives NULL.
    """
    n, d = (F.abs(c).cast("decimal(27,2)") for c in (numerator, denominator))
    scaled = n * F.lit(2 * times * 10**places).cast("decimal(9,0)") + d
    doubled = F.nullif(d * F.lit(2).cast("decimal(1,0)"), F.lit(0).cast("decimal(1,0)"))
    whole = F.call_function("div", scaled, doubled).cast("decimal(20,0)")
    sign = F.when((numerator < 0) != (denominator < 0), -1).otherwise(1).cast("decimal(1,0)")
    return sign * whole * F.lit(Decimal(1).scaleb(-places))


def build_time(run_ts: dt.datetime | None = None) -> Column:
    """Timestamp stamped on rows by a build: the given time, else now."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(run_ts).cast("timestamp")


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def local_timestamp(value: dt.datetime | str) -> Column:
    """A wall-clock timestamp without time zone, like the delivery times."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")
