"""The sales fact and the joins around it.

The fact has one row per clean line whose order date is a calendar day,
with the target of its exact day, category and segment attached (a line
matching two targets gives two rows).  The calendar filter is a date range,
so Spark pushes it into the Parquet scan of the clean lines.

Targets are keyed by day, category and segment, so their number is bounded
by the calendar, not by the order volume; Spark broadcasts them when its
size estimate says they are small and shuffles both sides otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import as_date, build_time, decimal_ratio, exact_decimal_ratio
from tillroll.functions.repeated import split_repeated
from tillroll.operators.calendar import DEFAULT_END, DEFAULT_START
from tillroll.operators.clean import discount_amount, has_discount


def in_calendar(lines: DataFrame, start: dt.date | str = DEFAULT_START, end: dt.date | str = DEFAULT_END) -> DataFrame:
    """Lines whose order date is a day of the calendar range."""
    return lines.where(F.col("order_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def _targets(clean_targets: DataFrame) -> DataFrame:
    return clean_targets.select(
        F.col("target_date").alias("_t_date"),
        F.col("category").alias("_t_category"),
        F.col("segment").alias("_t_segment"),
        F.col("target"),
    )


def attach_targets(lines: DataFrame, clean_targets: DataFrame) -> DataFrame:
    """Left join each line to the targets of its exact day, category and segment
    (case-sensitive after cleaning; NULL never matches)."""
    t = _targets(clean_targets)
    cond = (
        (F.col("order_date") == F.col("_t_date"))
        & (F.col("category") == F.col("_t_category"))
        & (F.col("segment") == F.col("_t_segment"))
    )
    return lines.join(t, cond, "left").drop("_t_date", "_t_category", "_t_segment")


def target_lookup(clean_lines: DataFrame, clean_targets: DataFrame) -> DataFrame:
    return attach_targets(clean_lines, clean_targets).select(
        "line_id", "order_date", "category", "segment", "sales", "target"
    )


def attainment_pct(target: Column) -> Column:
    """100 * sales / target to 2 places; NULL unless the target is positive."""
    return F.when(target > 0, decimal_ratio(F.col("sales"), target, precision=20, scale_by=100))


def target_gap(target: Column, precision: int = 16) -> Column:
    """Signed gap to the whole target, once per line."""
    return (F.col("sales") - target).cast(f"decimal({precision},2)")


def target_attainment(clean_lines: DataFrame, clean_targets: DataFrame) -> DataFrame:
    t = F.col("target")
    return attach_targets(clean_lines, clean_targets).select(
        "line_id",
        "sales",
        "target",
        attainment_pct(t).alias("attainment_pct"),
        target_gap(t).alias("target_gap"),
        t.isNull().alias("has_no_target"),
    )


FACT_COLUMNS = [
    "sale_key", "date_key", "customer_id", "product_id", "order_id",
    "sales", "quantity", "profit", "cost", "gross_sales", "discount_amount", "unit_price",
    "discount", "margin_pct", "target", "attainment_pct", "target_gap",
    "is_loss", "is_deep_discount", "is_abnormal_delay", "has_no_target", "has_discount",
    "loaded_at", "transformed_at", "created_at",
]
AUDIT_COLUMNS = ["loaded_at", "transformed_at", "created_at"]


def sales_fact(
    clean_lines: DataFrame,
    clean_targets: DataFrame,
    start: dt.date | str = DEFAULT_START,
    end: dt.date | str = DEFAULT_END,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Sales fact: one row per clean line inside the calendar and matching target.

    Rows equal in every column but the audit times are kept once (the
    latest times stay); only rows that share their ``sale_key`` are compared.
    ``transformed_at`` is when the line was cleaned.  Lines outside the calendar
    are dropped; the rejected-lines audit keeps track of them.
    """
    lines = in_calendar(clean_lines, start, end)
    t = F.col("target")
    rows = attach_targets(lines, clean_targets).select(
        F.md5("line_id").alias("sale_key"),
        F.col("order_date").alias("date_key"),
        "customer_id",
        "product_id",
        "order_id",
        "sales",
        "quantity",
        "profit",
        "cost",
        "gross_sales",
        discount_amount().alias("discount_amount"),
        "unit_price",
        "discount",
        "margin_pct",
        "target",
        attainment_pct(t).alias("attainment_pct"),
        target_gap(t).alias("target_gap"),
        "is_loss",
        "is_deep_discount",
        "is_abnormal_delay",
        t.isNull().alias("has_no_target"),
        has_discount().alias("has_discount"),
        "loaded_at",
        "transformed_at",
    )
    business = [c for c in FACT_COLUMNS if c not in AUDIT_COLUMNS]
    once, several = split_repeated(rows, F.xxhash64("sale_key"))
    several = several.groupBy(*business).agg(F.max("loaded_at").alias("loaded_at"), F.max("transformed_at").alias("transformed_at"))
    return once.unionByName(several).select(*business, "loaded_at", "transformed_at", build_time(run_ts).alias("created_at"))


def targets_by_month(
    clean_lines: DataFrame,
    clean_targets: DataFrame,
    start: dt.date | str = DEFAULT_START,
    end: dt.date | str = DEFAULT_END,
) -> DataFrame:
    """Compare each calendar line with the month's summed target of its category
    and segment.  Targets are summed first, so the join side holds one row per
    (category, segment, month) and no line is multiplied."""
    monthly = clean_targets.groupBy(
        F.col("category").alias("_t_category"),
        F.col("segment").alias("_t_segment"),
        F.year("target_date").alias("_t_year"),
        F.month("target_date").alias("_t_month"),
    ).agg(F.sum("target").cast("decimal(25,2)").alias("month_target"))
    lines = in_calendar(clean_lines, start, end)
    cond = (
        (F.col("category") == F.col("_t_category"))
        & (F.col("segment") == F.col("_t_segment"))
        & (F.year("order_date") == F.col("_t_year"))
        & (F.month("order_date") == F.col("_t_month"))
    )
    mt = F.col("month_target")
    return lines.join(monthly, cond, "left").select(
        "line_id",
        "order_date",
        "category",
        "segment",
        "sales",
        mt,
        attainment_pct(mt).alias("attainment_pct"),
        target_gap(mt, precision=26).alias("target_gap"),
    )


def star_join(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_order: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """The fact joined to its four dimensions; a key with k dimension rows gives
    k rows.  The calendar (one row per day of its range) is broadcast; the
    other dimensions grow with the data and are left to Spark's adaptive
    planner, which broadcasts them at run time when they are small and splits
    skewed partitions of a hot customer otherwise."""
    f = fact.alias("f")
    d = F.broadcast(dim_date.select("date_id", "date_day", "year", "month")).alias("d")
    c = dim_customer.select("customer_id", "segment", "region", "country", "zone").alias("c")
    o = dim_order.select("order_id", "ship_days").alias("o")
    p = dim_product.select("product_id", "category", "subcategory").alias("p")
    return (
        f.join(d, F.col("f.date_key") == F.col("d.date_id"))
        .join(p, F.col("f.product_id") == F.col("p.product_id"))
        .join(c, F.col("f.customer_id") == F.col("c.customer_id"))
        .join(o, F.col("f.order_id") == F.col("o.order_id"))
        .select(
            "f.sale_key", "d.date_day", "d.year", "d.month", "f.customer_id", "c.segment", "c.region",
            "c.country", "c.zone", "f.order_id", "o.ship_days", "f.product_id", "p.category",
            "p.subcategory", "f.sales",
        )
    )


def target_coverage(
    clean_lines: DataFrame,
    clean_targets: DataFrame,
    start: dt.date | str = DEFAULT_START,
    end: dt.date | str = DEFAULT_END,
) -> DataFrame:
    """How much of each month's business has a target to compare with.

    Per (year, month, category, segment) of the calendar lines: lines and
    revenue, and those with at least one target of their exact day, category
    and segment, with both shares in percent (2 places).  Target keys are
    de-duplicated before the join, so a line counts once however many
    targets match it.
    """
    keys = clean_targets.select(
        F.col("target_date").alias("_t_date"), F.col("category").alias("_t_category"),
        F.col("segment").alias("_t_segment"),
    ).distinct()
    cond = (
        (F.col("order_date") == F.col("_t_date"))
        & (F.col("category") == F.col("_t_category"))
        & (F.col("segment") == F.col("_t_segment"))
    )
    lines = in_calendar(clean_lines, start, end).join(keys, cond, "left")
    covered = F.col("_t_date").isNotNull()
    totals = lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "category",
                           "segment").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(covered).alias("covered_lines"),
        F.sum("sales").cast("decimal(25,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(covered, F.col("sales"))), F.lit(0)).cast("decimal(25,2)").alias("covered_revenue"),
    )
    return totals.select(
        "*",
        exact_decimal_ratio(F.col("covered_lines"), F.col("lines"), times=100).cast("decimal(20,2)").alias("line_coverage_pct"),
        exact_decimal_ratio(F.col("covered_revenue"), F.col("revenue"), times=100).cast("decimal(20,2)").alias("revenue_coverage_pct"),
    )
