"""Read the landed raw tables of a delivery folder.

A delivery folder holds one Parquet table per input: ``order_lines`` and
``sales_targets`` (one row per delivered file row, with its file name, row
number and arrival time) and ``build_runs`` (the schedule of mart builds).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def files_state(spark: SparkSession, folder: str, *names: str) -> tuple:
    """Path, size and modification time of the tables' files: equal as long as no delivery changes them."""
    files = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in system.listStatus(path)]
    return tuple(sorted(files))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered order-line rows as landed, copies and corrections included."""
    return read_table(spark, folder, "order_lines")


def sales_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered target rows as landed."""
    return read_table(spark, folder, "sales_targets")


def build_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per scheduled build: run_id, run_at, start_date, end_date, as_of."""
    return read_table(spark, folder, "build_runs")
