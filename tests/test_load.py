"""Keyed raw tables: latest delivery wins, upserts, schema guard, lengths."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixture_rows import D, delivered, fixture_lines, line
from tillroll.operators import load
from tillroll.sources.catalog import publish_table

LATER = dt.datetime(2015, 5, 1, 3, 0)


def test_latest_delivery_replaces_and_null_ids_are_all_kept(spark):
    first = fixture_lines()
    null_id = line(0, "O0", D(2015, 1, 1), None, None, "C1", "Consumer", "PA", "1.00", "1", "0", "0.10")
    null_id = (None,) + null_id[1:]
    rows = delivered(spark, first + [null_id, null_id])
    corrected = delivered(
        spark,
        [line(1, " o1 ", D(2015, 1, 1), D(2015, 1, 4), "Standard", "c1", "consumer", "pa", "90.00", "2", "0.1",
              "15.00")],
        source_file="lines_201504_fix.csv",
        delivered_at=LATER,
    )
    raw = load.load_order_lines(rows.unionByName(corrected)).collect()
    assert len(raw) == 9 + 2
    l1 = [r for r in raw if r.line_id == "L1"]
    assert len(l1) == 1 and l1[0].sales == Decimal("90.00") and l1[0].source_file == "lines_201504_fix.csv"
    assert sum(1 for r in raw if r.line_id is None) == 2


def test_copies_of_one_file_row_count_once(spark):
    rows = delivered(spark, fixture_lines())
    raw = load.load_order_lines(rows.unionByName(rows))
    assert raw.count() == 9


def test_upsert_equals_loading_everything_and_is_repeatable(spark):
    first = delivered(spark, fixture_lines())
    batch = delivered(
        spark,
        [
            line(1, " o1 ", D(2015, 1, 1), D(2015, 1, 4), "Standard", "c1", "consumer", "pa", "99.00", "2", "0",
                 "9.00"),
            line(10, "O10", D(2015, 4, 1), D(2015, 4, 2), "Standard", "C2", "Corporate", "PA", "10.00", "1", "0",
                 "1.00"),
        ],
        source_file="lines_201504.csv",
        delivered_at=LATER,
    )
    table = publish_table(load.load_order_lines(first), "bronze", "upsert_test")
    merged = publish_table(load.upsert_order_lines(table, batch), "bronze", "upsert_test")
    assert merged.count() == 10
    assert merged.where("line_id = 'L1'").first().sales == Decimal("99.00")
    business = [c for c in merged.columns if c != "loaded_at"]
    everything = load.load_order_lines(first.unionByName(batch)).select(*business)
    assert sorted(merged.select(*business).collect()) == sorted(everything.collect())
    again = load.upsert_order_lines(merged, batch).select(*business)
    assert sorted(again.collect()) == sorted(merged.select(*business).collect())


def test_upsert_leaves_the_rows_of_the_table_in_place(spark):
    table = load.load_order_lines(delivered(spark, fixture_lines()))
    table = publish_table(table.repartition(3), "bronze", "upsert_in_place")
    batch = delivered(spark, fixture_lines()[:2], source_file="later.csv", delivered_at=LATER)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if nothing were known to be small
    try:
        merged = load.upsert_order_lines(table, batch)
        assert "Exchange hashpartitioning" not in merged._jdf.queryExecution().executedPlan().toString()
        assert merged.where("source_file = 'later.csv'").count() == 2 and merged.count() == 9
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_schema_change_is_refused_and_table_unchanged(spark):
    table = publish_table(load.load_order_lines(delivered(spark, fixture_lines())), "bronze", "schema_test")
    before = sorted(table.collect())
    batch = delivered(spark, fixture_lines()[:1], delivered_at=LATER).withColumn("note", F.lit("x"))
    with pytest.raises(load.SchemaMismatch, match="note"):
        load.upsert_order_lines(table, batch)
    assert sorted(spark.table("bronze.schema_test").collect()) == before


def test_nullability_alone_is_not_a_schema_change(spark):
    table = load.load_order_lines(delivered(spark, fixture_lines()))
    batch = delivered(spark, fixture_lines()[:1], delivered_at=LATER)
    batch = batch.withColumn("line_id", F.coalesce("line_id", F.lit("x")))
    assert load.upsert_order_lines(table, batch).count() == 9


def test_over_long_id_fails_the_load(spark):
    long_id = "X" * 51
    rows = [line(1, "O1", D(2015, 1, 1), None, None, "C1", "Consumer", "PA", "1.00", "1", "0", "0.10",
                 line_id=long_id)]
    with pytest.raises(Exception, match="line_id longer than 50"):
        load.load_order_lines(delivered(spark, rows)).collect()


def test_high_water_filter(spark):
    old = delivered(spark, fixture_lines()[:3])
    new = delivered(spark, fixture_lines()[3:], source_file="later.csv", delivered_at=LATER)
    both = old.unionByName(new)
    assert load.high_water_filter(both, old).count() == 6
    assert load.high_water_filter(both, old.limit(0)).count() == 9


def test_target_upsert_uses_the_three_part_key(spark):
    from tests.fixture_rows import fixture_targets

    targets = fixture_targets(spark)
    table = load.load_sales_targets(targets)
    revised = targets.limit(1).withColumn("target", F.lit(Decimal("250.00")).cast("decimal(15,2)")).withColumn(
        "delivered_at", F.lit(LATER).cast("timestamp_ntz"))
    merged = load.upsert_sales_targets(table, revised).collect()
    assert len(merged) == 3
    assert {r.target for r in merged if r.segment == "consumer"} == {Decimal("250.00")}
