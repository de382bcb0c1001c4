"""Delivered versions of order lines over time, and what they did to reported months.

A line's version is current from its delivery until the next delivery of the
same line.  A line has at most one version per delivery time, so putting its
versions in order is a small window whatever the number of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import as_date, exact_decimal_ratio
from tillroll.operators.calendar import DEFAULT_END, DEFAULT_START
from tillroll.operators.clean import is_valid_line
from tillroll.schemas import LINEAGE_COLUMNS, ORDER_LINE_COLUMNS


def line_versions(delivered: DataFrame) -> DataFrame:
    """Versions of every line with ``valid_from`` and ``valid_to`` (NULL: still current).

    Of several rows of a line with one delivery time, the last by file and row
    counts.  Rows without a line id are never replaced and all kept.
    """
    rows = delivered.select(*ORDER_LINE_COLUMNS, *LINEAGE_COLUMNS, F.col("delivered_at").alias("valid_from"))
    payload = [c for c in rows.columns if c not in ("line_id", "valid_from")]
    latest = F.max_by(F.struct(*payload), F.struct(*LINEAGE_COLUMNS)).alias("_latest")
    known = rows.where("line_id IS NOT NULL").groupBy("line_id", "valid_from").agg(latest)
    following = F.lead("valid_from").over(Window.partitionBy("line_id").orderBy("valid_from"))
    known = known.select("line_id", "valid_from", "_latest.*", following.alias("valid_to"))
    unknown = rows.where("line_id IS NULL").withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    return known.unionByName(unknown).select(*rows.columns, "valid_to")


def order_line_history(delivered: DataFrame) -> DataFrame:
    """Every version once: file rows that were taken in twice count as one."""
    versions = line_versions(delivered)
    unknown = versions.where("line_id IS NULL").dropDuplicates(LINEAGE_COLUMNS)
    return versions.where("line_id IS NOT NULL").unionByName(unknown)


def first_reports(build_runs: DataFrame, start: dt.date | str = DEFAULT_START, end: dt.date | str = DEFAULT_END) -> DataFrame:
    """(month, run): the earliest build at or after each month's end, NULL if there was none.

    Builds are reduced to the first of each month, so the ordered window holds
    one row per calendar month.
    """
    months = build_runs.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)), F.expr("INTERVAL 1 MONTH"))).alias("month")
    ).select("month", F.add_months("month", 1).alias("at"))
    runs = build_runs.groupBy(F.trunc(F.col("run_at").cast("date"), "month").alias("at")).agg(
        F.min(F.struct("run_at", "run_id")).alias("run")
    )
    following = Window.orderBy("at").rowsBetween(0, Window.unboundedFollowing)
    reported = months.join(runs, "at", "full").select("month", F.first("run", ignorenulls=True).over(following).alias("run"))
    return reported.where("month IS NOT NULL")


def revenue_restatements(
    delivered: DataFrame, build_runs: DataFrame, start: dt.date | str = DEFAULT_START, end: dt.date | str = DEFAULT_END
) -> DataFrame:
    """Lines and revenue of each month as first reported and as known now.

    A corrected line counts with the values, and in the month, of the version
    current at the time.
    """
    reports = first_reports(build_runs, start, end)
    lines = line_versions(delivered).where(is_valid_line()).withColumn("month", F.trunc("order_date", "month"))
    now = F.col("valid_to").isNull()
    then = (F.col("valid_from") <= F.col("run.run_at")) & (now | (F.col("valid_to") > F.col("run.run_at")))
    counted = lines.join(F.broadcast(reports), "month").groupBy("month").agg(  # one row per calendar month
        F.count_if(then).alias("then_lines"), F.sum(F.when(then, F.col("sales"))).alias("then_sales"),
        F.count_if(now).alias("now_lines"), F.sum(F.when(now, F.col("sales"))).alias("now_sales"),
    )

    def or_zero(column: str, kind: str):
        return F.coalesce(F.col(column), F.lit(0)).cast(kind)

    was_reported = F.col("run").isNotNull()
    rows = reports.join(counted, "month", "left").select(
        F.date_format("month", "yyyy-MM").alias("year_month"),
        F.col("run.run_id").alias("first_run_id"),
        F.when(was_reported, or_zero("then_lines", "bigint")).alias("first_lines"),
        F.when(was_reported, or_zero("then_sales", "decimal(25,2)")).alias("first_revenue"),
        or_zero("now_lines", "bigint").alias("current_lines"),
        or_zero("now_sales", "decimal(25,2)").alias("current_revenue"),
    ).withColumn("revenue_change", (F.col("current_revenue") - F.col("first_revenue")).cast("decimal(26,2)"))
    change = exact_decimal_ratio(F.col("revenue_change"), F.col("first_revenue"), times=100).cast("decimal(20,2)")
    return rows.withColumn("change_pct", F.when(F.col("first_revenue") > 0, change))
