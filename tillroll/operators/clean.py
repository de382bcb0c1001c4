"""Cleaning and enrichment of raw order lines and targets.

Everything here is a per-row projection or filter: one narrow stage, no
shuffle, with the validity filter pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import build_time, decimal_ratio, flag, trim_spaces, upper_trim

# Identifiers and segment: trimmed and upper-cased.
UPPER_TEXT = ["line_id", "order_id", "customer_id", "product_id", "segment"]
# Labels: trimmed, case kept.
TRIMMED_TEXT = [
    "ship_mode",
    "customer_name",
    "city",
    "region",
    "country",
    "zone",
    "category",
    "subcategory",
    "product_name",
]

# Largest delay, in days, that is still a normal shipment.
MAX_NORMAL_SHIP_DAYS = 30
# Discount rate from which a line counts as deeply discounted.
DEEP_DISCOUNT_RATE = 0.5


def normalized(name: str) -> Column:
    if name in UPPER_TEXT:
        return upper_trim(name).alias(name)
    if name in TRIMMED_TEXT:
        return trim_spaces(name).alias(name)
    return F.col(name)


def normalize_text(lines: DataFrame) -> DataFrame:
    """Trim and upper-case ids and segment, trim other labels; other columns pass."""
    return lines.select(*[normalized(c) for c in lines.columns])


def is_valid_line() -> Column:
    """Complete enough to keep: order date, order, customer, product, sales and a
    positive quantity.  An id made only of blanks still counts as present."""
    return flag(
        F.col("order_date").isNotNull()
        & F.col("order_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("sales").isNotNull()
        & F.col("quantity").isNotNull()
        & (F.col("quantity") > 0)
    )


def ship_days() -> Column:
    """Days from order to shipment; negative when shipped first, NULL when unknown."""
    return F.datediff("ship_date", "order_date")


def is_abnormal_delay(days: Column) -> Column:
    return flag((days < 0) | (days > MAX_NORMAL_SHIP_DAYS))


def unit_price() -> Column:
    """sales / quantity to 2 places when quantity > 0, else 0.00."""
    return F.when(F.col("quantity") > 0, decimal_ratio(F.col("sales"), F.col("quantity"))).otherwise(
        F.lit(0).cast("decimal(15,2)")
    )


def cost() -> Column:
    return (F.col("sales") - F.col("profit")).cast("decimal(15,2)")


def margin_pct() -> Column:
    """100 * profit / sales to 2 places when sales > 0 (NULL for a NULL profit), else 0.00, also for a NULL sales."""
    return F.when(F.col("sales") > 0, decimal_ratio(F.col("profit"), F.col("sales"), scale_by=100)).otherwise(
        F.lit(0).cast("decimal(15,2)")
    )


def gross_sales() -> Column:
    """Amount before discount: sales / (1 - discount); sales itself when there is
    no positive discount; NULL for a 100% discount."""
    return F.when(F.col("discount") > 0, decimal_ratio(F.col("sales"), F.lit(1) - F.col("discount"))).otherwise(
        F.col("sales").cast("decimal(15,2)")
    )


def discount_amount(gross: Column | None = None) -> Column:
    g = gross if gross is not None else F.col("gross_sales")
    return (g - F.col("sales")).cast("decimal(15,2)")


def is_loss() -> Column:
    return flag(F.col("profit") < 0)


def is_deep_discount() -> Column:
    return flag(F.col("discount") >= DEEP_DISCOUNT_RATE)


def has_discount() -> Column:
    return flag(F.col("discount") > 0)


def iso_weekday(day: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(day) + 1


CLEAN_SALES_COLUMNS = [
    "line_id", "order_id", "order_date", "ship_date", "ship_days", "ship_mode",
    "customer_id", "customer_name", "segment", "city", "region", "country", "zone",
    "product_id", "category", "subcategory", "product_name",
    "sales", "quantity", "discount", "profit",
    "unit_price", "cost", "margin_pct", "gross_sales",
    "year", "month", "quarter", "weekday",
    "is_loss", "is_deep_discount", "is_abnormal_delay",
    "loaded_at", "source_file", "file_row_number", "transformed_at",
]


def clean_sales(raw_lines: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Clean lines from the raw line table: keep complete lines, normalize text,
    derive delay, unit price, cost, margin, gross amount, date parts and flags."""
    kept = raw_lines.where(is_valid_line())
    days = ship_days()
    return normalize_text(kept).select(
        *[F.col(c) for c in ["line_id", "order_id", "order_date", "ship_date"]],
        days.alias("ship_days"),
        *[F.col(c) for c in [
            "ship_mode", "customer_id", "customer_name", "segment", "city", "region", "country", "zone",
            "product_id", "category", "subcategory", "product_name",
            "sales", "quantity", "discount", "profit",
        ]],
        unit_price().alias("unit_price"),
        cost().alias("cost"),
        margin_pct().alias("margin_pct"),
        gross_sales().alias("gross_sales"),
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.quarter("order_date").alias("quarter"),
        iso_weekday(F.col("order_date")).alias("weekday"),
        is_loss().alias("is_loss"),
        is_deep_discount().alias("is_deep_discount"),
        is_abnormal_delay(days).alias("is_abnormal_delay"),
        F.col("loaded_at"),
        F.col("source_file"),
        F.col("file_row_number"),
        build_time(run_ts).alias("transformed_at"),
    )


CLEAN_TARGET_COLUMNS = [
    "category", "segment", "target_date", "target", "is_invalid_target",
    "loaded_at", "source_file", "file_row_number", "transformed_at",
]


def clean_targets(raw_targets: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Clean targets: all three keys present and a positive amount; category
    trimmed, segment trimmed and upper-cased.  Targets that differ only in
    segment case become equal keys and are all kept."""
    kept = raw_targets.where(
        F.col("category").isNotNull()
        & F.col("target_date").isNotNull()
        & F.col("segment").isNotNull()
        & (F.col("target") > 0)
    )
    return kept.select(
        trim_spaces("category").alias("category"),
        upper_trim("segment").alias("segment"),
        "target_date",
        "target",
        (~flag(F.col("target") > 0)).alias("is_invalid_target"),
        "loaded_at",
        "source_file",
        "file_row_number",
        build_time(run_ts).alias("transformed_at"),
    )


def distinct_file_rows(delivered: DataFrame, columns: list[str]) -> DataFrame:
    """One row per delivered file row: copies ingested twice are identical, so a
    distinct over (source_file, file_row_number) and the wanted columns is exact."""
    return delivered.select("source_file", "file_row_number", *columns).dropDuplicates(
        ["source_file", "file_row_number"]
    )


def line_economics(lines: DataFrame) -> DataFrame:
    """Unit price, cost, margin, gross amount and discount amount per line."""
    gross = gross_sales()
    return lines.select(
        "source_file",
        "file_row_number",
        unit_price().alias("unit_price"),
        cost().alias("cost"),
        margin_pct().alias("margin_pct"),
        gross.alias("gross_sales"),
        discount_amount(gross).alias("discount_amount"),
    )


def line_flags(lines: DataFrame) -> DataFrame:
    return lines.select(
        "source_file",
        "file_row_number",
        is_loss().alias("is_loss"),
        is_deep_discount().alias("is_deep_discount"),
        has_discount().alias("has_discount"),
    )


def shipping_delay(lines: DataFrame) -> DataFrame:
    days = ship_days()
    return lines.select(
        "source_file", "file_row_number", days.alias("ship_days"), is_abnormal_delay(days).alias("is_abnormal_delay")
    )


def valid_sales(lines: DataFrame) -> DataFrame:
    return lines.select("source_file", "file_row_number", "line_id", is_valid_line().alias("is_valid"))
