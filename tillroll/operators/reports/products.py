"""Product performance: totals, margins, rankings, revenue share, recent
sales and activity period per product attribute combination.

Rows are the fact joined to the product dimension and the calendar (a
product id with k dimension rows counts k times), grouped by product id,
name, category and subcategory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import ordered_positions
from tillroll.operators.reports import templates

PRODUCT_KEYS = ["product_id", "product_name", "category", "subcategory"]
TOTALS = ["revenue", "total_profit", "total_quantity", "order_count", "customer_count"]
MARGINS = ["avg_unit_price", "avg_discount", "avg_margin_pct", "realized_margin_pct", "revenue_per_order"]
RANKS = ["revenue", "total_profit", "total_quantity", "revenue_rank", "profit_rank", "quantity_rank"]
SHARE = ["revenue", "revenue_share_pct"]
RECENT = ["revenue_30d", "profit_30d"]
ACTIVITY = ["first_sale", "last_sale", "active_days"]

DEFAULT_AS_OF = dt.date(2015, 12, 31)


def product_figures(
    fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF
) -> DataFrame:
    """All columns of the product report but the ranks, unordered.  ``as_of`` is
    the day the 30-day figures count back from (the current date when None)."""
    return templates.run("product_figures", {"fact": fact, "dim_date": dim_date, "dim_product": dim_product}, as_of)


def product_performance(fact, dim_date, dim_product, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every product with its ranks, presented by revenue descending."""
    frames = {"fact": fact, "dim_date": dim_date, "dim_product": dim_product}
    ranks = product_ranks(fact, dim_date, dim_product, as_of)
    return templates.run("product_performance", frames | {"product_ranks": ranks}, as_of).orderBy(F.desc("revenue"))


def _part(columns: list[str]):
    def query(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
        return product_figures(fact, dim_date, dim_product, as_of).select(*PRODUCT_KEYS, *columns)

    return query


product_totals = _part(TOTALS)
product_margins = _part(MARGINS)


def product_ranks(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ranks by revenue, profit and quantity, each a permutation of 1..n.

    Each ranking range-partitions the product totals on its order instead of
    moving every product into one task; ties are broken by the product
    attributes, NULL measures rank last.
    """
    totals = product_figures(fact, dim_date, dim_product, as_of).select(
        *PRODUCT_KEYS, "revenue", "total_profit", "total_quantity"
    )
    tiebreak = [F.col(c).asc_nulls_last() for c in PRODUCT_KEYS]
    ranked = totals
    for measure, rank in [("revenue", "revenue_rank"), ("total_profit", "profit_rank"),
                          ("total_quantity", "quantity_rank")]:
        ranked = ordered_positions(ranked, [F.col(measure).desc_nulls_last(), *tiebreak], rank)
        ranked = ranked.withColumn(rank, F.col(rank).cast("int"))
    return ranked.select(*PRODUCT_KEYS, *RANKS)
product_revenue_share = _part(SHARE)
product_recent_sales = _part(RECENT)
product_activity = _part(ACTIVITY)
