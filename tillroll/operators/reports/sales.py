"""Sales reports straight from the clean lines: targets met, baskets, the scorecard."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import as_date, exact_decimal_ratio, trim_spaces, upper_trim
from tillroll.operators.calendar import DEFAULT_END, DEFAULT_START
from tillroll.schemas import DELIVERY_ORDER

# What the scorecard can be split by, each with the flag that marks its totals.
SPLITS = {"month": "all_months", "segment": "all_segments", "zone": "all_zones", "category": "all_categories"}


def target_achievement(
    lines: DataFrame, delivered_targets: DataFrame, start: dt.date | str = DEFAULT_START, end: dt.date | str = DEFAULT_END
) -> DataFrame:
    """Revenue against target per month, category and segment.

    Targets and sales are added up side by side, never joined line by line, so
    each target counts once however many lines were sold.  Of targets whose day,
    category and segment are equal after cleaning, the last delivered counts.
    """
    missing, keys = F.lit(None).cast("decimal(15,2)"), ["category", "segment"]
    in_range = F.col("target_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    days = (
        delivered_targets.where(in_range & F.col("category").isNotNull() & F.col("segment").isNotNull())
        .groupBy(trim_spaces("category").alias("category"), upper_trim("segment").alias("segment"), "target_date")
        .agg(F.max_by("target", F.struct(*DELIVERY_ORDER)).alias("target"))
        .where("target > 0")
    )
    goals = days.select(F.date_format("target_date", "yyyy-MM").alias("year_month"), *keys, missing.alias("sales"), "target")
    sold = lines.select(F.date_format("order_date", "yyyy-MM").alias("year_month"), *keys, "sales", missing.alias("target"))
    totals = sold.unionByName(goals).groupBy("year_month", *keys).agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(25,2)").alias("revenue"),
        F.sum("target").cast("decimal(25,2)").alias("target"),
        F.count("target").alias("target_days"),
    )
    return totals.withColumns({
        "attainment_pct": exact_decimal_ratio(F.col("revenue"), F.col("target"), times=100).cast("decimal(20,2)"),
        "target_gap": (F.col("revenue") - F.col("target")).cast("decimal(26,2)"),
    })


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and its lift over chance.

    Lines are reduced to one row per order and product before they are paired,
    so an order gives no more pairs than its different products do.
    """
    baskets = lines.select("order_id", "product_id").distinct()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    every_order = baskets.agg(F.count_distinct("order_id")).scalar()
    pairs = (
        baskets.toDF("order_id", "product_a")
        .join(baskets.toDF("order_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    lift = F.col("orders_together").cast("double") * every_order / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
        .join(orders.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


# Orders of the splits whose beginnings are, taken together, every choice of splits.
ORDERINGS = [
    ("month", "segment", "zone", "category"),
    ("segment", "zone", "category", "month"),
    ("zone", "category", "month", "segment"),
    ("category", "month", "segment", "zone"),
    ("month", "zone", "segment", "category"),
    ("segment", "category", "month", "zone"),
]


def _choices() -> dict[frozenset[str], tuple[str, ...]]:
    """Each choice of splits, with an ordering that begins with it."""
    return {frozenset(order[:n]): order for order in ORDERINGS for n in range(len(SPLITS) + 1)}


def _first_of_id(lines: DataFrame, column: str) -> tuple[DataFrame, list[str]]:
    """For each choice of splits, how many values of ``column`` each finest group is the first to hold.

    Such numbers can be added up over groups, which distinct counts cannot.  A
    value's groups are few; sorted by an ordering, one is the first of a
    beginning where that differs from the group before.
    """
    flags = {}
    for n, (chosen, order) in enumerate(_choices().items()):
        value = Window.partitionBy(column).orderBy("year", *order)
        same = [F.lag(c).over(value).eqNullSafe(F.col(c)) for c in ["year", *order[: len(chosen)]]]  # a year is never NULL
        flags[f"{column}_{n}"] = (F.col(column).isNotNull() & ~reduce(and_, same)).cast("int")
    groups = lines.select("year", *SPLITS, column).distinct().withColumns(flags)
    return groups.groupBy("year", *SPLITS).agg(*[F.sum(name).alias(name) for name in flags]), list(flags)


def sales_scorecard(lines: DataFrame) -> DataFrame:
    """Orders, customers, revenue and profit for every choice of splits, against the year before.

    Grouping by many subsets copies each row once per subset, so everything is
    added up at the finest level first and only those sums are copied.
    """
    finest, choices = ["year", *SPLITS], _choices()
    parts = lines.groupBy(*finest).agg(F.sum("sales").alias("sales"), F.sum("profit").alias("earned"))
    measures = [F.sum("sales").cast("decimal(25,2)").alias("revenue"), F.sum("earned").cast("decimal(25,2)").alias("profit")]
    for column, name in [("order_id", "orders"), ("customer_id", "customers")]:
        firsts, names = _first_of_id(lines, column)
        parts = parts.unionByName(firsts, allowMissingColumns=True)
        totals = [
            F.when(reduce(and_, [F.grouping(s) == int(s not in chosen) for s in SPLITS]), F.sum(first))
            for chosen, first in zip(choices, names)
        ]
        measures.append(F.coalesce(*totals).alias(name))
    flags = [(F.grouping(column) == 1).alias(flag) for column, flag in SPLITS.items()]
    subsets = [["year", *[s for s in SPLITS if s in chosen]] for chosen in choices]
    rows = parts.groupingSets(subsets, "year", *SPLITS).agg(*flags, *measures)

    keys = [*SPLITS, *SPLITS.values()]
    rows = rows.select("year", *keys, "orders", "customers", "revenue", "profit")

    by_year = Window.partitionBy(*keys).orderBy("year")
    earlier = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("revenue").over(by_year))
    rows = rows.withColumn("prev_revenue", earlier)
    growth = exact_decimal_ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"), times=100)
    return rows.withColumn("growth_pct", F.when(F.col("prev_revenue") > 0, growth.cast("decimal(20,2)")))
