"""Column definitions of the raw inputs.

Raw order lines and targets are bound by position.  Text columns carry a
declared maximum length that a load enforces.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Business columns of an order line, in file order, with their Spark types.
ORDER_LINE_FIELDS: list[tuple[str, T.DataType]] = [
    ("line_id", T.StringType()),
    ("order_id", T.StringType()),
    ("order_date", T.DateType()),
    ("ship_date", T.DateType()),
    ("ship_mode", T.StringType()),
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("segment", T.StringType()),
    ("city", T.StringType()),
    ("region", T.StringType()),
    ("country", T.StringType()),
    ("zone", T.StringType()),
    ("product_id", T.StringType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("product_name", T.StringType()),
    ("sales", T.DecimalType(15, 2)),
    ("quantity", T.DecimalType(10, 2)),
    ("discount", T.DecimalType(5, 4)),
    ("profit", T.DecimalType(15, 2)),
]

# Declared maximum lengths of the order-line text columns.
ORDER_LINE_TEXT_LENGTHS: dict[str, int] = {
    "line_id": 50,
    "order_id": 50,
    "ship_mode": 50,
    "customer_id": 50,
    "customer_name": 200,
    "segment": 50,
    "city": 100,
    "region": 100,
    "country": 100,
    "zone": 100,
    "product_id": 50,
    "category": 100,
    "subcategory": 100,
    "product_name": 300,
}

# Business columns of a sales target, in file order.
TARGET_FIELDS: list[tuple[str, T.DataType]] = [
    ("category", T.StringType()),
    ("target_date", T.DateType()),
    ("segment", T.StringType()),
    ("target", T.DecimalType(15, 2)),
]

# Declared maximum lengths of the target text columns.
TARGET_TEXT_LENGTHS: dict[str, int] = {"category": 100, "segment": 50}

ORDER_LINE_COLUMNS = [name for name, _ in ORDER_LINE_FIELDS]
TARGET_COLUMNS = [name for name, _ in TARGET_FIELDS]
TARGET_KEY = ["category", "target_date", "segment"]
LINE_KEY = ["line_id"]

# Columns that say where a raw row came from.
LINEAGE_COLUMNS = ["source_file", "file_row_number"]
# Order in which deliveries are applied: later rows replace earlier ones.
DELIVERY_ORDER = ["delivered_at", "source_file", "file_row_number"]


def text_schema(columns: list[str]) -> T.StructType:
    """All-text schema used to read delivered CSV files by position."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def typed_schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_LINE_SCHEMA = typed_schema(
    ORDER_LINE_FIELDS
    + [
        ("source_file", T.StringType()),
        ("file_row_number", T.LongType()),
        ("loaded_at", T.TimestampType()),
    ]
)

RAW_TARGET_SCHEMA = typed_schema(
    TARGET_FIELDS
    + [
        ("source_file", T.StringType()),
        ("file_row_number", T.LongType()),
        ("loaded_at", T.TimestampType()),
    ]
)
