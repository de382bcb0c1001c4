"""Small hand-built delivery used by the formula tests.

Names, ids and places are made up for the tests.  Expected values in the
tests are worked out by hand from the mart's rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.schemas import ORDER_LINE_FIELDS, TARGET_FIELDS

D = dt.date
DELIVERED = dt.datetime(2015, 4, 1, 3, 0)

LINE_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in ORDER_LINE_FIELDS]
    + [T.StructField("source_file", T.StringType()), T.StructField("file_row_number", T.LongType()),
       T.StructField("delivered_at", T.TimestampNTZType())]
)
TARGET_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in TARGET_FIELDS]
    + [T.StructField("source_file", T.StringType()), T.StructField("file_row_number", T.LongType()),
       T.StructField("delivered_at", T.TimestampNTZType())]
)

PRODUCTS = {
    "pa": ("Tech", "Phones", "Phone A"),
    "PA": ("Tech", "Phones", "Phone A"),
    "PB": ("Tech", "Cables", "Cable B"),
    "PC": ("Office", "Paper", "Paper C"),
}
NAMES = {"c1": "Ann Sample", "C1": "Ann Sample", "C2": "Bo Sample", "C3": "Cy Sample", "C4": "Di Sample",
         "C5": "Ed Sample", None: "Nobody"}


def line(n, order, order_date, ship_date, mode, customer, segment, product, sales, qty, disc, profit,
         city="Springfield", line_id=None):
    category, subcategory, name = PRODUCTS[product]
    return (
        line_id or f"L{n}", order, order_date, ship_date, mode, customer, NAMES.get(customer, "Someone"), segment,
        city, "North Region", "Freedonia", "North", product, category, subcategory, name,
        Decimal(sales), Decimal(qty), None if disc is None else Decimal(disc),
        None if profit is None else Decimal(profit),
    )


def fixture_lines() -> list[tuple]:
    return [
        line(1, " o1 ", D(2015, 1, 1), D(2015, 1, 4), "Standard", "c1", "consumer", "pa", "100.00", "2", "0", "20.00"),
        line(2, "O1", D(2015, 1, 1), D(2015, 1, 4), "Standard", "C1", "Consumer", "PB", "2.01", "2", "0.5", "-1.00"),
        line(3, "O2", D(2015, 3, 1), D(2015, 4, 1), "Express", "C1", "Consumer", "PA", "150.00", "3", "0.25", "30.00"),
        line(4, "O3", D(2014, 12, 31), D(2014, 12, 30), "Express", "C2", "Corporate", "PA", "200.00", "4", None, None),
        line(5, "O4", D(2014, 10, 2), D(2014, 11, 1), "Standard", "C3", "Corporate", "PC", "50.00", "1", "0.1", "5.00"),
        line(6, "O5", D(2014, 10, 1), None, None, "C4", "Home Office", "PC", "0.00", "1", "0", "0.00"),
        line(7, "O6", D(2016, 1, 1), D(2016, 1, 2), "Standard", "C5", "Consumer", "PA", "10.00", "1", "0", "1.00"),
        line(8, "O7", D(2015, 1, 1), D(2015, 1, 2), "Standard", "C1", "Consumer", "PA", "10.00", "0", "0", "1.00"),
        line(9, "O8", D(2015, 1, 1), D(2015, 1, 2), "Standard", None, "Consumer", "PA", "10.00", "1", "0", "1.00"),
    ]


def delivered(spark: SparkSession, rows: list[tuple], source_file: str = "lines_201503.csv",
              delivered_at: dt.datetime = DELIVERED) -> DataFrame:
    full = [r + (source_file, i + 1, delivered_at) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, LINE_SCHEMA)


def fixture_targets(spark: SparkSession) -> DataFrame:
    rows = [
        ("Tech", D(2015, 1, 1), "consumer", Decimal("200.00")),
        ("Tech", D(2015, 3, 15), "Consumer", Decimal("300.00")),
        ("Office", D(2014, 10, 2), "Corporate", Decimal("0.00")),
    ]
    full = [r + ("targets_2015.csv", i + 1, DELIVERED) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, TARGET_SCHEMA)
