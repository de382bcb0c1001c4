"""Build the mart from delivered rows, one layer after the other.

Each layer is written once as a table in its namespace and the next layer
reads it back, so every stage starts from stored Parquet (with pruning and
pushdown) instead of recomputing its inputs, and a lost executor costs at
most the stage it was running.

Layers and their tables:

- bronze: ``order_lines`` and ``sales_targets``, the keyed raw tables;
- silver: ``clean_sales`` and ``clean_targets``;
- gold: ``dim_date``, ``dim_customer``, ``dim_product``, ``dim_order`` and
  ``sales_fact``, and what the reports compare with all products or customers:
  ``product_ranks`` and ``customer_quartiles``;
- analytics: views ``monthly_performance``, ``product_performance`` and
  ``customer_analysis``, evaluated on read over the gold tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.expressions import as_date
from tillroll.operators import calendar, clean, dimensions, fact, load
from tillroll.operators.reports import customers, products, templates
from tillroll.sources.catalog import (
    ANALYTICS,
    BRONZE,
    GOLD,
    SILVER,
    folder_exists,
    point_table,
    publish_table,
    publish_view,
    qualified,
    read_layer_table,
    table_location,
)

DEFAULT_AS_OF = dt.date(2015, 12, 31)

# (object, layer, table) for every table the build writes, in build order.
TABLES = [
    ("load_order_lines", BRONZE, "order_lines"),
    ("load_sales_targets", BRONZE, "sales_targets"),
    ("clean_sales", SILVER, "clean_sales"),
    ("clean_targets", SILVER, "clean_targets"),
    ("dim_date", GOLD, "dim_date"),
    ("dim_customer", GOLD, "dim_customer"),
    ("dim_product", GOLD, "dim_product"),
    ("dim_order", GOLD, "dim_order"),
    ("sales_fact", GOLD, "sales_fact"),
]
VIEWS = ["monthly_performance", "product_performance", "customer_analysis"]


@dataclass(frozen=True)
class BuildParams:
    """Parameters of one mart build: calendar range and the reports' "today"."""

    start: dt.date = calendar.DEFAULT_START
    end: dt.date = calendar.DEFAULT_END
    as_of: dt.date | None = DEFAULT_AS_OF

    @staticmethod
    def of(start=calendar.DEFAULT_START, end=calendar.DEFAULT_END, as_of=DEFAULT_AS_OF) -> "BuildParams":
        return BuildParams(as_date(start), as_date(end), as_date(as_of) if as_of is not None else None)


@dataclass
class Mart:
    """The tables of one build, as read back from the catalog."""

    raw_lines: DataFrame
    raw_targets: DataFrame
    clean_lines: DataFrame
    clean_targets: DataFrame
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_order: DataFrame
    fact: DataFrame
    params: BuildParams
    locations: dict[str, str] = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        """The tables the data checks run on, under the checks' names."""
        return {
            "raw_lines": self.raw_lines,
            "raw_targets": self.raw_targets,
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_order": self.dim_order,
            "sales_fact": self.fact,
        }

    def by_object(self) -> dict[str, DataFrame]:
        return {
            "load_order_lines": self.raw_lines,
            "load_sales_targets": self.raw_targets,
            "clean_sales": self.clean_lines,
            "clean_targets": self.clean_targets,
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_order": self.dim_order,
            "sales_fact": self.fact,
        }


def build_layers_after_bronze(
    spark: SparkSession, raw_lines: DataFrame, raw_targets: DataFrame, params: BuildParams
) -> Mart:
    """Silver and gold from the raw tables; each table is written, then read back."""
    clean_lines = publish_table(clean.clean_sales(raw_lines), SILVER, "clean_sales")
    clean_targets = publish_table(clean.clean_targets(raw_targets), SILVER, "clean_targets")
    dim_date = publish_table(
        calendar.dim_date(calendar.range_of(spark, params.start, params.end)), GOLD, "dim_date"
    )
    dim_customer = publish_table(dimensions.dim_customer(clean_lines), GOLD, "dim_customer")
    dim_product = publish_table(dimensions.dim_product(clean_lines), GOLD, "dim_product")
    dim_order = publish_table(dimensions.dim_order(clean_lines), GOLD, "dim_order")
    sales_fact = publish_table(
        fact.sales_fact(clean_lines, clean_targets, params.start, params.end), GOLD, "sales_fact"
    )
    publish_table(products.product_ranks(sales_fact, dim_date, dim_product, params.as_of), GOLD, "product_ranks")
    publish_table(customers.customer_quartiles(sales_fact, dim_customer), GOLD, "customer_quartiles")
    mart = Mart(raw_lines, raw_targets, clean_lines, clean_targets, dim_date, dim_customer, dim_product, dim_order,
                sales_fact, params)
    mart.locations = current_locations(spark)
    return mart


def build_mart(
    spark: SparkSession, order_lines: DataFrame, sales_targets: DataFrame, params: BuildParams = BuildParams()
) -> Mart:
    """Load the delivered rows and build every layer, then publish the views."""
    raw_lines = publish_table(load.load_order_lines(order_lines), BRONZE, "order_lines")
    raw_targets = publish_table(load.load_sales_targets(sales_targets), BRONZE, "sales_targets")
    mart = build_layers_after_bronze(spark, raw_lines, raw_targets, params)
    publish_report_views(spark, params.as_of)
    return mart


def revenue_by_object(spark: SparkSession, mart: Mart) -> DataFrame:
    """(object, revenue) of the line tables and the reports."""
    amounts = {"load_order_lines": (mart.raw_lines, "sales"), "clean_sales": (mart.clean_lines, "sales"),
               "sales_fact": (mart.fact, "sales")} | {name: (read_view(spark, name), "revenue") for name in VIEWS}
    sums = [df.agg(F.sum(column).cast("decimal(25,2)").alias("revenue")).select(F.lit(name).alias("object"), "revenue")
            for name, (df, column) in amounts.items()]
    return reduce(DataFrame.unionByName, sums)


def current_locations(spark: SparkSession) -> dict[str, str]:
    tables = [(layer, name) for _, layer, name in TABLES] + [(GOLD, "product_ranks"), (GOLD, "customer_quartiles")]
    return {f"{layer}.{name}": table_location(spark, layer, name) for layer, name in tables}


def put_back(spark: SparkSession, mart: Mart) -> bool:
    """Make the catalog show the tables of ``mart`` again where others were published since.

    Replaced versions stay on disk, so nothing is built.  False if one of them is gone.
    """
    now = current_locations(spark)
    replaced = {table: location for table, location in mart.locations.items() if now[table] != location}
    if not all(folder_exists(spark, location) for location in replaced.values()):
        return False
    for table, location in replaced.items():
        point_table(spark.read.parquet(location), *table.split("."), location)
    return True


def publish_report_views(spark: SparkSession, as_of: dt.date | str | None = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Publish the three reports as views in the analytics namespace.

    The views select from the gold tables by name, so they show the latest
    build on every read; with ``as_of=None`` "today" is the reading day.
    """
    gold = {
        "fact": qualified(GOLD, "sales_fact"),
        "dim_date": qualified(GOLD, "dim_date"),
        "dim_customer": qualified(GOLD, "dim_customer"),
        "dim_order": qualified(GOLD, "dim_order"),
        "dim_product": qualified(GOLD, "dim_product"),
        "product_ranks": qualified(GOLD, "product_ranks"),
        "customer_quartiles": qualified(GOLD, "customer_quartiles"),
    }
    order_by = {
        "monthly_performance": " ORDER BY year DESC, month DESC, revenue DESC",
        "product_performance": " ORDER BY revenue DESC",
        "customer_analysis": " ORDER BY revenue DESC",
    }
    views = {}
    for name in VIEWS:
        body = templates.view_sql(name, gold, as_of)
        views[name] = publish_view(spark, ANALYTICS, name, f"SELECT * FROM ({body}) AS report{order_by[name]}")
    return views


def read_view(spark: SparkSession, name: str) -> DataFrame:
    return read_layer_table(spark, ANALYTICS, name)


def build_summary(spark: SparkSession, mart: Mart) -> DataFrame:
    """One row per built object: its name, layer and row count.

    Counts are computed by Spark per table; only these twelve numbers reach
    the Spark driver.
    """
    counts = [(obj, layer, df.count()) for (obj, layer, _), df in zip(TABLES, mart.by_object().values())]
    counts += [(name, ANALYTICS, read_view(spark, name).count()) for name in VIEWS]
    schema = T.StructType(
        [T.StructField("object", T.StringType()), T.StructField("layer", T.StringType()),
         T.StructField("row_count", T.LongType())]
    )
    return spark.createDataFrame(counts, schema)


def report_frames(mart: Mart) -> dict[str, DataFrame]:
    """The three reports over a built mart, as DataFrames."""
    from tillroll.operators.reports import monthly

    return {
        "monthly_performance": monthly.monthly_performance(
            mart.fact, mart.dim_date, mart.dim_customer, mart.dim_order, mart.dim_product
        ),
        "product_performance": products.product_performance(mart.fact, mart.dim_date, mart.dim_product,
                                                            mart.params.as_of),
        "customer_analysis": customers.customer_analysis(mart.fact, mart.dim_date, mart.dim_customer, mart.dim_order,
                                                         mart.params.as_of),
    }

