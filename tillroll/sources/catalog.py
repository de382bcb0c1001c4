"""Layer namespaces and atomic table replacement on plain Parquet.

Each layer (bronze, silver, gold, analytics, ...) is a catalog database.  A
table is an external Parquet table whose data sits in a version folder under
the layer's location.  Publishing writes a new version folder first and only
then repoints the catalog entry, so readers see either the old or the new
table, and a failed write leaves the old one in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
ANALYTICS = "analytics"
TEST_FAILURES = "test_failures"
QUARANTINE = "quarantine"
SNAPSHOTS = "snapshots"

#: Tables are written once and kept in several versions, so they are packed more tightly than Spark's default.
COMPRESSION = "zstd"

# Version folders written by this process and when; only these may be removed again.
_WRITTEN_HERE: dict[str, float] = {}


def ensure_namespace(spark: SparkSession, layer: str) -> str:
    """Create the layer's database if needed and return its location."""
    if not spark.catalog.databaseExists(layer):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    return spark.catalog.getDatabase(layer).locationUri.rstrip("/")


def qualified(layer: str, name: str) -> str:
    return f"`{layer}`.`{name}`"


def table_location(spark: SparkSession, layer: str, name: str) -> str | None:
    ident = qualified(layer, name)
    if not spark.catalog.tableExists(f"{layer}.{name}"):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def _same_columns(a: DataFrame, b: DataFrame) -> bool:
    return [(f.name, f.dataType) for f in a.schema.fields] == [(f.name, f.dataType) for f in b.schema.fields]


def _delete_path(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def version_folder(spark: SparkSession, layer: str, name: str, version: str) -> str:
    return f"{ensure_namespace(spark, layer)}/{name}/{version}"


def point_table(rows: DataFrame, layer: str, name: str, version: str) -> DataFrame:
    """Make ``layer.name`` show the version folder ``version``, which holds rows like ``rows``."""
    spark, ident = rows.sparkSession, qualified(layer, name)
    previous = table_location(spark, layer, name)
    if previous is None:
        drop_table(spark, layer, name)  # a view may bear the name
        _create_table(spark, ident, version)
    else:
        if _same_columns(spark.table(ident), rows):
            spark.sql(f"ALTER TABLE {ident} SET LOCATION '{version}'")
            spark.sql(f"REFRESH TABLE {ident}")
        else:
            spark.sql(f"DROP TABLE {ident}")
            _create_table(spark, ident, version)
    return spark.table(ident)


def folder_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def publish_table(
    df: DataFrame, layer: str, name: str, *, version: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as table ``layer.name``, replacing any previous version atomically.

    The new rows are written to a fresh version folder; the catalog entry is
    repointed only after that write succeeds.  The previous version stays for
    those who still read it; :func:`expire_versions` removes old ones.  A caller
    that may repeat a write (a replayed stream batch) passes a fixed ``version``
    name: a partial folder left by a failed attempt is then overwritten.
    ``partition_by`` names the last column, by whose values the rows are stored
    apart, so that :func:`replace_partitions` can renew some of them.  Rows that
    are scattered over its values are passed through :func:`gathered` first.
    Returns the table as read back from the catalog.
    """
    spark = df.sparkSession
    root = ensure_namespace(spark, layer)
    writer = df.write.option("compression", COMPRESSION)
    writer = writer.partitionBy(partition_by) if partition_by else writer
    if version is None:
        version = f"{root}/{name}/v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        writer.mode("errorifexists").format("parquet").save(version)
    else:
        version = f"{root}/{name}/{version}"
        writer.mode("overwrite").format("parquet").save(version)
    _WRITTEN_HERE[version] = time.time()

    return point_table(df, layer, name, version)


def gathered(df: DataFrame, column: str) -> DataFrame:
    """Bring the rows of a partition together, so that it gets few files; large ones are split.

    This moves every row, so it is for rows that lie scattered, not for those
    that were read from such partitions or arrive in their order.
    """
    return df.hint("rebalance", F.col(column))


def _create_table(spark: SparkSession, ident: str, location: str) -> None:
    """Partitions are found in the table's folder, so that one change of location moves them all."""
    option = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(option)
    spark.conf.set(option, "false")
    try:
        spark.sql(f"CREATE TABLE {ident} USING parquet LOCATION '{location}'")
    finally:
        spark.conf.set(option, before)


def replace_partitions(rows: DataFrame, layer: str, name: str, column: str, emptied: Collection = ()) -> None:
    """Write ``rows`` over the partitions of ``layer.name`` that they belong to; all others stay as they are.

    ``rows`` may read the table itself: Spark writes them in full before it puts
    the new partitions in place.  ``emptied`` are values of ``column`` of which
    no row is left; the table is then written anew without them.
    """
    spark, ident = rows.sparkSession, qualified(layer, name)
    table = spark.table(ident)
    rows = rows.select(*table.columns)
    if len(emptied):
        kept = table.where(~F.col(column).isin(*emptied))
        present = [r[0] for r in rows.select(column).distinct().collect()]  # a few of the table's partitions
        publish_table(kept.where(~F.col(column).isin(*present)).unionByName(rows), layer, name, partition_by=column)
        return
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column)
    writer.option("compression", COMPRESSION).parquet(table_location(spark, layer, name))
    spark.sql(f"REFRESH TABLE {ident}")


def table_properties(spark: SparkSession, layer: str, name: str) -> dict[str, str]:
    """Properties of a table, none if it does not exist."""
    if not spark.catalog.tableExists(f"{layer}.{name}"):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(layer, name)}").collect()}


def set_table_properties(spark: SparkSession, layer: str, name: str, **values: object) -> None:
    pairs = ", ".join(f"'{key}' = '{value}'" for key, value in values.items())
    spark.sql(f"ALTER TABLE {qualified(layer, name)} SET TBLPROPERTIES ({pairs})")


def expire_versions(spark: SparkSession, layer: str, name: str, older_than: float) -> int:
    """Remove the table's replaced versions written over ``older_than`` seconds ago; return their number.

    Touches only folders that this process wrote, and never the current version.
    A DataFrame that still reads a removed version fails, so keep versions for
    as long as the longest job runs.
    """
    current, root = table_location(spark, layer, name), f"{ensure_namespace(spark, layer)}/{name}/"
    old = [v for v, at in _WRITTEN_HERE.items() if v.startswith(root) and v != current and at <= time.time() - older_than]
    for version in old:
        _delete_path(spark, version)
        del _WRITTEN_HERE[version]
    return len(old)


def drop_table(spark: SparkSession, layer: str, name: str) -> None:
    """Forget the table or view; its files stay."""
    if spark.catalog.tableExists(f"{layer}.{name}"):
        kind = "VIEW" if spark.catalog.getTable(f"{layer}.{name}").tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {qualified(layer, name)}")


def read_layer_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    return spark.table(qualified(layer, name))


def publish_view(spark: SparkSession, layer: str, name: str, select_sql: str) -> DataFrame:
    """Publish ``select_sql`` as a persistent view ``layer.name``, evaluated on read."""
    ensure_namespace(spark, layer)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(layer, name)} AS {select_sql}")
    return spark.table(qualified(layer, name))


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and scratch tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only when the session has
    none (a local run) does it fall back to a folder under the warehouse.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints"
        sc.setCheckpointDir(configured)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/{purpose}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it back."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
