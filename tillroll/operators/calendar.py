"""The calendar: one row per day of a build's date range.

The range comes from a one-row DataFrame of ``start_date`` and ``end_date``
(a build's parameters), so a calendar driven by the build schedule never
passes through the Spark driver.  The calendar holds one row per day of the
range, a size fixed by the dates and not by the data, which makes it a safe
broadcast side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.expressions import as_date, build_time

# Calendar range of the mart when a build gives none.
DEFAULT_START = dt.date(2012, 1, 1)
DEFAULT_END = dt.date(2015, 12, 31)


def latest_run_range(build_runs: DataFrame) -> DataFrame:
    """start_date and end_date of the build with the highest run_id."""
    latest = build_runs.agg(F.max_by(F.struct("start_date", "end_date"), "run_id").alias("r"))
    return latest.select("r.start_date", "r.end_date")


def range_of(spark: SparkSession, start: dt.date | str = DEFAULT_START, end: dt.date | str = DEFAULT_END) -> DataFrame:
    schema = T.StructType([T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType())])
    return spark.createDataFrame([(as_date(start), as_date(end))], schema)


def date_spine(date_range: DataFrame) -> DataFrame:
    """One row per day from start_date to end_date, both included; empty when
    start_date > end_date.  There is no cap on the number of days."""
    days = F.when(
        F.col("start_date") <= F.col("end_date"),
        F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY")),
    )
    return date_range.select(F.explode(days).alias("date_day"))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def calendar_attributes(spine: DataFrame) -> DataFrame:
    """Numbers and ASCII labels of each day."""
    d = F.col("date_day")
    return spine.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
        F.date_format(d, "MMM").alias("month_name"),
        F.concat(_two(F.month(d)), F.lit("-"), F.date_format(d, "MMM")).alias("month_label"),
        F.concat(F.lit("T"), F.quarter(d).cast("string")).alias("quarter_label"),
        F.date_format(d, "E").alias("weekday_name"),
    )


def weekday_number(day: Column, sunday_zero: bool = False) -> Column:
    """ISO Monday 1 .. Sunday 7, or Sunday 0 .. Saturday 6 with ``sunday_zero``."""
    if sunday_zero:
        return F.dayofweek(day) - 1
    return F.weekday(day) + 1


def weekday_flags(weekday: Column) -> tuple[Column, Column]:
    """Weekend is weekday 6 or 7, workday 1 to 5, whatever the numbering."""
    return weekday.isin(6, 7), weekday.between(1, 5)


def calendar_flags(spine: DataFrame, sunday_zero: bool = False) -> DataFrame:
    d = F.col("date_day")
    wd = weekday_number(d, sunday_zero)
    weekend, workday = weekday_flags(wd)
    cols = [d, wd.alias("weekday"), weekend.alias("is_weekend"), workday.alias("is_workday")]
    if not sunday_zero:
        cols += [(F.dayofmonth(d) == 1).alias("is_month_start"), (d == F.last_day(d)).alias("is_month_end")]
    return spine.select(*cols)


def calendar_offsets(spine: DataFrame) -> DataFrame:
    """Day before and after, a week, a month and a year before; month and year
    steps clamp to the last day of a shorter month."""
    d = F.col("date_day")
    return spine.select(
        d,
        F.date_sub(d, 1).alias("prev_day"),
        F.date_add(d, 1).alias("next_day"),
        F.date_sub(d, 7).alias("prev_week"),
        F.add_months(d, -1).alias("prev_month"),
        F.add_months(d, -12).alias("prev_year"),
    )


DIM_DATE_COLUMNS = [
    "date_id", "date_day", "year", "year_month", "year_quarter", "month", "month_name", "month_label",
    "quarter", "quarter_label", "week_of_year", "week", "day_of_month", "day_of_year", "weekday",
    "weekday_name", "is_weekend", "is_workday", "is_month_start", "is_month_end",
    "prev_day", "next_day", "prev_week", "prev_month", "prev_year", "created_at",
]


def dim_date(date_range: DataFrame, run_ts: dt.datetime | None = None, sunday_zero: bool = False) -> DataFrame:
    """Calendar dimension, one row per day, ordered by day."""
    spine = date_spine(date_range)
    d = F.col("date_day")
    wd = weekday_number(d, sunday_zero)
    weekend, workday = weekday_flags(wd)
    return (
        calendar_attributes(spine)
        .select(
            d.alias("date_id"),
            d,
            "year",
            "year_month",
            "year_quarter",
            "month",
            "month_name",
            "month_label",
            "quarter",
            "quarter_label",
            "week_of_year",
            F.col("week_of_year").alias("week"),
            "day_of_month",
            "day_of_year",
            wd.alias("weekday"),
            "weekday_name",
            weekend.alias("is_weekend"),
            workday.alias("is_workday"),
            (F.dayofmonth(d) == 1).alias("is_month_start"),
            (d == F.last_day(d)).alias("is_month_end"),
            F.date_sub(d, 1).alias("prev_day"),
            F.date_add(d, 1).alias("next_day"),
            F.date_sub(d, 7).alias("prev_week"),
            F.add_months(d, -1).alias("prev_month"),
            F.add_months(d, -12).alias("prev_year"),
            build_time(run_ts).alias("created_at"),
        )
        .orderBy("date_day")
    )
