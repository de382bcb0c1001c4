"""Loads and builds that run again: other folders, new deliveries, open readers."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest

from tillroll import jobs
from tillroll.functions.expressions import exact_decimal_ratio
from tillroll.operators.reports import customers, templates
from tillroll.plans import mart
from tillroll.sources.catalog import BRONZE, expire_versions, publish_table

TARGETS = "category,target_date,segment,target\nPhones,2014-01-0{day},Consumer,{amount}\n,2014-01-0{day},Consumer,5.00\n"


def deliver(folder, day, amount="10.00"):
    folder.mkdir(exist_ok=True)
    (folder / f"targets_{day}.csv").write_text(TARGETS.format(day=day, amount=amount))
    return str(folder)


def test_a_new_delivery_is_seen(spark, data_dir, tmp_path):
    for name in ("order_lines", "sales_targets"):
        spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet")).limit(300).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    lines = str(tmp_path / "order_lines.parquet")
    before = jobs.mart_for(spark, str(tmp_path)).raw_lines.count()
    assert jobs.load_order_lines(spark, str(tmp_path)).count() == before
    added = spark.read.parquet(lines).limit(1).selectExpr("'NEW-LINE' AS line_id", "* EXCEPT (line_id)")
    added.write.mode("append").parquet(lines)
    assert jobs.load_order_lines(spark, str(tmp_path)).count() == before + 1
    assert jobs.mart_for(spark, str(tmp_path)).raw_lines.where("line_id = 'NEW-LINE'").count() == 1


def test_another_version_of_a_table_causes_no_new_build(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    built = jobs.mart_for(spark, folder)
    refreshed = jobs.table_refresh(spark, folder).count()
    jobs.dim_date(spark, folder)
    assert mart.current_locations(spark) != built.locations
    assert jobs.mart_for(spark, folder) is built
    assert mart.current_locations(spark) == built.locations
    assert spark.table("silver.clean_sales").count() == refreshed
    gone = replace(built, locations=built.locations | {"gold.dim_date": str(tmp_path / "gone")})
    assert not mart.put_back(spark, gone)
    assert mart.current_locations(spark) == built.locations


def test_readers_keep_the_version_they_opened(spark):
    old = publish_table(spark.range(3), BRONZE, "versions")
    new = publish_table(spark.range(5), BRONZE, "versions")
    assert (old.count(), new.count()) == (3, 5)
    assert expire_versions(spark, BRONZE, "versions", older_than=3600) == 0
    assert expire_versions(spark, BRONZE, "versions", older_than=0) == 1
    assert spark.table(f"{BRONZE}.versions").count() == 5


def test_ratios_of_sums_are_rounded_once(spark):
    sums = spark.sql("""SELECT CAST(a AS DECIMAL(25,2)) AS total_profit, CAST(b AS DECIMAL(25,2)) AS revenue FROM VALUES
        ('333350000.01', '1000000000.03'), ('-1.00', '8.00'), ('0.01', '2.00'), ('1.00', '0.00'), (NULL, '1.00') AS t(a, b)""")
    expected = [Decimal("33.33"), Decimal("-12.50"), Decimal("0.50"), None, None]
    column = exact_decimal_ratio(sums.total_profit, sums.revenue, times=100)
    assert [r[0] for r in sums.select(column).collect()] == expected
    assert [r[0] for r in sums.selectExpr(templates.RATIOS["realized_margin_pct"]).collect()] == expected


def test_cohorts_by_hand(spark):
    rows = [("A", "2014-01-31", 10), ("A", "2014-02-01", 5), ("A", "2014-02-20", 1), ("B", "2014-01-02", 20), ("C", "2014-03-05", 0), ("C", "2015-03-01", 7)]
    lines = spark.createDataFrame(rows, "customer_id string, d string, s int").selectExpr(
        "customer_id", "CAST(d AS DATE) AS order_date", "CAST(s AS DECIMAL(15,2)) AS sales")
    found = sorted(tuple(r) for r in customers.customer_cohorts(lines).collect())
    january, march = dt.date(2014, 1, 1), dt.date(2014, 3, 1)
    assert found == [
        (january, 0, 2, 2, 100, 30, 100), (january, 1, 2, 1, 50, 6, 20), (march, 0, 1, 1, 100, 0, None), (march, 12, 1, 1, 100, 7, None)]
