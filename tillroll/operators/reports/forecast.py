"""Monthly revenue forecast per category and segment, to set future targets.

Model: seasonal naive with growth.  A month is forecast as the revenue of
the same month one year earlier, times the group's growth (revenue of its
last twelve fitted months over the twelve before); further years compound
the growth.  Retail months repeat their season from year to year, and the
trailing-year ratio carries the trend without being pulled by single peak
months.  Every step is a grouped aggregation over monthly totals and a join
on (group, month); the future months are generated per group, a fixed
number of rows each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["category", "segment"]


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per (category, segment, year, month) with a running month index t."""
    return lines.groupBy(*GROUP, F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum("sales").alias("revenue")
    ).withColumn("t", F.col("year") * 12 + F.col("month") - 1)


def _same_group(left: str, right: str):
    return F.col(f"{left}.category").eqNullSafe(F.col(f"{right}.category")) & F.col(f"{left}.segment").eqNullSafe(
        F.col(f"{right}.segment")
    )


def sales_forecast(lines: DataFrame, horizon: int = 12, fit_until: tuple[int, int] | None = None) -> DataFrame:
    """Forecast revenue for the ``horizon`` months after the last fitted month.

    ``lines`` are clean lines (category, segment, order_date, sales).
    ``fit_until`` (year, month) limits the history to earlier months, for
    held-out evaluation.  Output: category, segment, year, month,
    forecast_revenue, base_revenue (same month of the last fitted year) and
    growth (trailing-year ratio).
    """
    history = monthly_revenue(lines)
    last = (
        F.lit(fit_until[0] * 12 + fit_until[1] - 1)
        if fit_until is not None
        else history.agg(F.max("t")).scalar()
    )
    history = history.where(F.col("t") <= last)
    age = last - F.col("t")
    growth = history.groupBy(*GROUP).agg(
        F.sum(F.when(age < 12, F.col("revenue"))).alias("recent"),
        F.sum(F.when((age >= 12) & (age < 24), F.col("revenue"))).alias("before"),
    ).select(
        *GROUP,
        F.coalesce(F.try_divide(F.col("recent").cast("double"), F.col("before").cast("double")), F.lit(1.0)).alias(
            "growth"
        ),
    )
    base = history.where(age < 12).select(*GROUP, (F.col("t") % 12).alias("slot"), "revenue")
    future = growth.select(*GROUP, "growth", F.explode(F.sequence(last + 1, last + horizon)).alias("t"))
    joined = future.alias("f").join(
        base.alias("b"), _same_group("f", "b") & ((F.col("f.t") % 12) == F.col("b.slot")), "left"
    )
    years_ahead = F.ceil((F.col("f.t") - last) / 12)
    base_revenue = F.coalesce(F.col("b.revenue"), F.lit(0)).cast("double")
    return joined.select(
        F.col("f.category").alias("category"),
        F.col("f.segment").alias("segment"),
        F.floor(F.col("f.t") / 12).cast("int").alias("year"),
        (F.col("f.t") % 12 + 1).cast("int").alias("month"),
        (base_revenue * F.pow(F.col("f.growth"), years_ahead)).cast("decimal(25,2)").alias("forecast_revenue"),
        base_revenue.cast("decimal(25,2)").alias("base_revenue"),
        F.col("f.growth").alias("growth"),
    )
