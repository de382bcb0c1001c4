"""One change to the hand-built delivery at a time, and what it must do."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.fixture_rows import D, delivered, fixture_lines, fixture_targets, line
from tillroll.operators import clean, dimensions, fact, load, quality
from tillroll.operators.reports import customers
from tillroll.plans.mart import BuildParams, build_mart

AS_OF = dt.date(2015, 3, 31)


def build(spark, rows):
    return build_mart(spark, delivered(spark, rows), fixture_targets(spark), BuildParams.of(as_of=AS_OF))


def test_order_shipped_on_two_days_counts_its_lines_twice(spark):
    rows = fixture_lines()
    rows[1] = line(2, "O1", D(2015, 1, 1), D(2015, 1, 5), "Standard", "C1", "Consumer", "PB", "2.01", "2", "0.5",
                   "-1.00")
    mart = build(spark, rows)
    assert mart.dim_order.where("order_id = 'O1'").count() == 2
    c1 = customers.customer_rfm(mart.fact, mart.dim_date, mart.dim_customer, mart.dim_order, AS_OF).where(
        "customer_id = 'C1'").first()
    assert c1.revenue == Decimal("354.02")  # lines 1 and 2 counted twice, line 3 once


def test_full_discount_gives_no_gross_amount(spark):
    rows = [line(1, "O1", D(2015, 1, 1), D(2015, 1, 2), "Standard", "C1", "Consumer", "PA", "10.00", "1", "1",
                 "-5.00")]
    cleaned = clean.clean_sales(load.load_order_lines(delivered(spark, rows))).first()
    assert cleaned.gross_sales is None
    assert cleaned.is_deep_discount


def test_ids_differing_in_case_are_two_raw_lines_but_one_sale_key(spark):
    rows = fixture_lines()[:2] + [
        line(10, "O9", D(2015, 1, 2), D(2015, 1, 3), "Standard", "C1", "Consumer", "PA", "5.00", "1", "0", "1.00",
             line_id="a1"),
        line(11, "O9", D(2015, 1, 2), D(2015, 1, 3), "Standard", "C1", "Consumer", "PA", "6.00", "1", "0", "1.00",
             line_id="A1"),
    ]
    mart = build(spark, rows)
    report = {(r.table_name, r.column_name, r.check): r for r in quality.quality_report(mart.tables()).collect()}
    assert report[("raw_lines", "line_id", "unique")].passed
    assert not report[("sales_fact", "sale_key", "unique")].passed


def test_missing_product_is_an_orphan(spark):
    mart = build(spark, fixture_lines())
    tables = mart.tables()
    tables["dim_product"] = mart.dim_product.where("product_id <> 'PB'")
    orphans = quality.check_relationships(tables).collect()
    assert [(r.column_name, r.value, r.orphan_rows) for r in orphans] == [("product_id", "PB", 1)]


def test_targets_by_month_sum_the_month(spark):
    mart = build(spark, fixture_lines())
    rows = {r.line_id: r for r in fact.targets_by_month(mart.clean_lines, mart.clean_targets).collect()}
    assert rows["L1"].month_target == Decimal("200.00")
    assert rows["L3"].month_target == Decimal("300.00")
    assert rows["L3"].attainment_pct == Decimal("50.00")


def test_latest_dimensions_keep_one_row_per_id(spark):
    rows = fixture_lines()
    rows[2] = line(3, "O2", D(2015, 3, 1), D(2015, 4, 1), "Express", "C1", "Consumer", "PA", "150.00", "3", "0.25",
                   "30.00", city="Shelbyville")
    cleaned = clean.clean_sales(load.load_order_lines(delivered(spark, rows)))
    latest = {r.customer_id: r.city for r in dimensions.dim_customer_latest(cleaned).collect()}
    assert latest["C1"] == "Shelbyville"
    assert dimensions.dim_customer_latest(cleaned).count() == dimensions.dim_customer_latest(
        cleaned).select("customer_id").distinct().count()


@pytest.mark.parametrize("places", [2])
def test_rounding_is_half_away_from_zero(spark, places):
    rows = [
        line(1, "O1", D(2015, 1, 1), D(2015, 1, 2), "Standard", "C1", "Consumer", "PA", "0.05", "2", "0", "0.01"),
        line(2, "O2", D(2015, 1, 1), D(2015, 1, 2), "Standard", "C1", "Consumer", "PA", "0.05", "2", "0", "-0.01"),
    ]
    got = {r.line_id: r for r in clean.clean_sales(load.load_order_lines(delivered(spark, rows))).collect()}
    assert got["L1"].unit_price == Decimal("0.03")  # 0.025
    assert got["L1"].margin_pct == Decimal("20.00")
    assert got["L2"].margin_pct == Decimal("-20.00")
