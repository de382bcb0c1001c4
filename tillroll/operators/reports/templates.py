"""Run a report template over DataFrames or publish it as a view over tables."""

from __future__ import annotations

import datetime as dt
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from tillroll.functions.expressions import as_date

_HERE = Path(__file__).parent


def exact_ratio(numerator: str, denominator: str, places: int = 2, times: int = 1) -> str:
    """SQL for times * numerator / denominator, rounded once, half away from zero.

    Integer division of the doubled operands is exact, where a decimal quotient
    has already been rounded to the digits that its type has room for.  A zero
    denominator gives NULL.
    """
    n, d = f"({numerator})", f"({denominator})"
    halves = f"(2 * {times * 10**places} * ABS({n}) + ABS({d})) DIV NULLIF(2 * ABS({d}), 0)"
    return f"CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END * CAST({halves} AS DECIMAL(20,0)) * {10**-places:.{places}f}"


# Placeholders for ratios of sums, over the column names of the reports that use them.
RATIOS = {
    "avg_line_sales": exact_ratio("g.revenue", "g.sales_lines"),
    "avg_unit_price": exact_ratio("g.price_sum", "g.price_lines"),
    "avg_discount": exact_ratio("g.discount_sum", "g.discount_lines", places=4),
    "avg_margin_pct": exact_ratio("margin_sum", "margin_lines"),
    "realized_margin_pct": exact_ratio("total_profit", "revenue", times=100),
    "revenue_per_order": exact_ratio("revenue", "order_count"),
    "revenue_share_pct": exact_ratio("revenue", "all_revenue", times=100),
    "growth_pct": exact_ratio("CAST(revenue - prev_revenue AS DECIMAL(25,2))", "CAST(prev_revenue AS DECIMAL(25,2))", times=100),
}


# Templates that others select from.
PARTS = ["product_figures", "customer_figures", "monthly_figures"]


@cache
def template(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    for part in PARTS:
        if f"FROM {{{part}}}" in text:
            text = text.replace(f"FROM {{{part}}}", f"FROM ({template(part)})").replace(f"{{{part}}}", part)
    for ratio, sql in RATIOS.items():
        text = text.replace(f"{{{ratio}}}", sql)
    return text


def date_literal(as_of: dt.date | str | None) -> str:
    """SQL for the report's "today": a fixed day, or the current date when None."""
    if as_of is None:
        return "current_date()"
    return f"DATE'{as_of_date(as_of).isoformat()}'"


def as_of_date(value: dt.date | str) -> dt.date:
    return as_date(value)


def run(name: str, frames: dict[str, DataFrame], as_of: dt.date | str | None = None) -> DataFrame:
    """Evaluate template ``name`` with its placeholders bound to ``frames``."""
    spark = next(iter(frames.values())).sparkSession
    text = template(name).replace("{as_of}", date_literal(as_of))
    return spark.sql(text, **frames)


def view_sql(name: str, tables: dict[str, str], as_of: dt.date | str | None = None) -> str:
    """Template ``name`` with its placeholders bound to qualified table names."""
    params = dict(tables)
    params["as_of"] = date_literal(as_of)
    return template(name).format(**params)
