"""Customer, product and order dimensions from the clean lines.

The plain dimensions keep one row per distinct attribute combination, so an
id seen with two addresses, names or shipments gets two rows (and its lines
count twice in reports that join it); the quality checks report such ids.
The ``*_latest`` variants keep exactly one row per id, the attributes of its
latest line.

Both are aggregations: Spark de-duplicates map-side before shuffling, so a
customer holding a large share of the lines adds no skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import build_time

CUSTOMER_ATTRIBUTES = ["customer_id", "customer_name", "segment", "city", "region", "country", "zone"]
PRODUCT_ATTRIBUTES = ["product_id", "product_name", "category", "subcategory"]
ORDER_ATTRIBUTES = ["order_id", "order_date", "ship_date", "ship_mode", "ship_days"]

# Which line is the latest one for an id: greatest order date, then line id,
# then file name and row number; NULLs sort lowest.
LATEST_LINE_ORDER = ["order_date", "line_id", "source_file", "file_row_number"]


def _distinct(lines: DataFrame, attributes: list[str], run_ts: dt.datetime | None) -> DataFrame:
    return lines.select(*attributes).distinct().withColumn("created_at", build_time(run_ts))


def dim_customer(clean_lines: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return _distinct(clean_lines, CUSTOMER_ATTRIBUTES, run_ts)


def dim_product(clean_lines: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return _distinct(clean_lines, PRODUCT_ATTRIBUTES, run_ts)


def dim_order(clean_lines: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    return _distinct(clean_lines, ORDER_ATTRIBUTES, run_ts)


def _latest(lines: DataFrame, attributes: list[str]) -> DataFrame:
    key, rest = attributes[0], attributes[1:]
    return (
        lines.groupBy(key)
        .agg(F.max_by(F.struct(*rest), F.struct(*LATEST_LINE_ORDER)).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in rest])
    )


def dim_customer_latest(clean_lines: DataFrame) -> DataFrame:
    """One row per customer id with the attributes of its latest line."""
    return _latest(clean_lines, CUSTOMER_ATTRIBUTES)


def dim_product_latest(clean_lines: DataFrame) -> DataFrame:
    return _latest(clean_lines, PRODUCT_ATTRIBUTES)


def dim_order_latest(clean_lines: DataFrame) -> DataFrame:
    return _latest(clean_lines, ORDER_ATTRIBUTES)
