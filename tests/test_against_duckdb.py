"""Every query with a DuckDB statement returns the same bag of rows as DuckDB.

The DuckDB statements restate each stage independently (see
``tillroll.crosscheck``), so agreement on the plain and the odd delivery
folders (NULLs, copies, repeated keys) checks cleaning, keys, joins,
rounding and windows together.
"""

import duckdb
import pytest

from tests.compare import as_bag
from tillroll import crosscheck, jobs

FOLDERS = ["sf0.001", "odd"]
AUDIT = {"loaded_at", "transformed_at", "created_at"}


def spark_result(spark, name, folder):
    if name == "clean_sales_business_columns":
        return jobs.clean_sales(spark, folder).drop(*AUDIT)
    if name == "sales_fact_business_columns":
        return jobs.sales_fact(spark, folder).drop(*AUDIT)
    return getattr(jobs, name)(spark, folder)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"no delivery folder {path}")
    return str(path)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for table in ["order_lines", "sales_targets", "build_runs"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(crosscheck.FINAL_SELECTS))
def test_same_rows_as_duckdb(spark, folder, duck, name):
    result = spark_result(spark, name, folder)
    expected = duck.execute(crosscheck.query(name))
    assert result.columns == [d[0] for d in expected.description]
    assert as_bag(result.collect()) == as_bag(expected.fetchall())
