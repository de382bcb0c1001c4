"""The mart's declared data checks, run as Spark queries.

A check returns the rows that violate it; it passes when it returns none.
Not-null checks count NULLs with one aggregation per table; unique checks
group a column and keep values seen twice; relationship checks aggregate the
child column first and anti-join the (much smaller) set of distinct child
values against the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.catalog import TEST_FAILURES, publish_table

# Declared not-null columns per table.
NOT_NULL = {
    "raw_lines": ["line_id", "order_id", "order_date", "customer_id", "product_id", "sales", "quantity"],
    "raw_targets": ["category", "target_date", "segment", "target"],
    "dim_date": ["date_id"],
    "dim_customer": ["customer_id"],
    "dim_product": ["product_id"],
    "dim_order": ["order_id"],
    "sales_fact": ["sale_key", "date_key", "customer_id", "product_id", "sales", "quantity"],
}

# Declared unique columns: (table, column).
UNIQUE = [
    ("raw_lines", "line_id"),
    ("dim_date", "date_id"),
    ("dim_customer", "customer_id"),
    ("dim_product", "product_id"),
    ("dim_order", "order_id"),
    ("sales_fact", "sale_key"),
]

# Declared relationships: (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("sales_fact", "date_key", "dim_date", "date_id"),
    ("sales_fact", "customer_id", "dim_customer", "customer_id"),
    ("sales_fact", "product_id", "dim_product", "product_id"),
]


def declared_checks() -> list[tuple[str, str, str]]:
    """All declared checks as (table, column, check)."""
    checks = [(t, c, "not_null") for t, cols in NOT_NULL.items() for c in cols]
    checks += [(t, c, "unique") for t, c in UNIQUE]
    checks += [(t, c, "relationships") for t, c, _, _ in RELATIONSHIPS]
    return checks


def _as_text(col: str) -> F.Column:
    return F.col(col).cast("string")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per not-null check: table_name, column_name, failures (NULL count)."""
    parts = []
    for table, cols in NOT_NULL.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                     F.col(c).cast("bigint").alias("failures"))
                            for c in cols
                        ]
                    )
                ).alias("r")
            ).select("r.*")
        )
    return reduce(DataFrame.unionByName, parts)


def _duplicates(df: DataFrame, table: str, column: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            _as_text(column).alias("value"),
            "occurrences",
        )
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per unique check and duplicated non-NULL value, with its count."""
    return reduce(DataFrame.unionByName, [_duplicates(tables[t], t, c) for t, c in UNIQUE])


def _orphans(child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("orphan_rows"))
    keys = parent.select(F.col(parent_column).alias(column))
    return values.join(keys, column, "left_anti").select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        _as_text(column).alias("value"),
        "orphan_rows",
    )


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per relationship check and orphan child value, with its row count."""
    return reduce(
        DataFrame.unionByName,
        [_orphans(tables[ct], ct, cc, tables[pt], pc) for ct, cc, pt, pc in RELATIONSHIPS],
    )


def _declared(spark: SparkSession) -> DataFrame:
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
         T.StructField("check", T.StringType())]
    )
    return spark.createDataFrame(declared_checks(), schema)


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared check with the number of rows it returns and whether it passed."""
    spark = next(iter(tables.values())).sparkSession
    not_null = check_not_null(tables).withColumn("check", F.lit("not_null"))
    unique = (
        check_unique(tables).groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("failures"))
        .withColumn("check", F.lit("unique"))
    )
    relationships = (
        check_relationships(tables).groupBy("table_name", "column_name")
        .agg(F.sum("orphan_rows").alias("failures"))
        .withColumn("check", F.lit("relationships"))
    )
    found = not_null.unionByName(unique).unionByName(relationships)
    return (
        _declared(spark)
        .join(found, ["table_name", "column_name", "check"], "left")
        .select(
            "table_name",
            "column_name",
            "check",
            F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
            (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("passed"),
        )
    )


def failing_rows(tables: dict[str, DataFrame], table: str, column: str, check: str) -> DataFrame:
    """The rows a check returns: NULL rows, duplicated values, or orphan child rows."""
    if check == "not_null":
        return tables[table].where(F.col(column).isNull())
    if check == "unique":
        return _duplicates(tables[table], table, column).select("value", "occurrences")
    for ct, cc, pt, pc in RELATIONSHIPS:
        if (ct, cc) == (table, column):
            keys = tables[pt].select(F.col(pc).alias(cc))
            return tables[ct].where(F.col(cc).isNotNull()).join(keys, cc, "left_anti")
    raise ValueError(f"no declared check {check} on {table}.{column}")


def store_failures(tables: dict[str, DataFrame], layer: str = TEST_FAILURES) -> DataFrame:
    """Write the failing rows of every failed check to its own table in the
    test-failure namespace (replacing earlier contents) and list what was stored.

    Only the per-check summary (one row per declared check) comes back to the
    Spark driver; failing rows go straight from executors to storage.
    """
    spark = next(iter(tables.values())).sparkSession
    failed = quality_report(tables).where(~F.col("passed")).collect()
    stored = []
    for row in failed:
        name = f"{row['check']}_{row['table_name']}_{row['column_name']}"
        written = publish_table(failing_rows(tables, row["table_name"], row["column_name"], row["check"]), layer, name)
        stored.append((row["table_name"], row["column_name"], row["check"], written.count()))
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
         T.StructField("check", T.StringType()), T.StructField("stored_rows", T.LongType())]
    )
    return spark.createDataFrame(stored, schema)
