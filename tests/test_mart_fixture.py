"""The whole mart on a small hand-built delivery, checked value by value."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixture_rows import delivered, fixture_lines, fixture_targets
from tillroll.operators import quality
from tillroll.operators.reports import customers, products
from tillroll.plans.mart import BuildParams, build_mart

AS_OF = dt.date(2015, 3, 31)


@pytest.fixture(scope="module")
def mart(spark):
    return build_mart(spark, delivered(spark, fixture_lines()), fixture_targets(spark), BuildParams.of(as_of=AS_OF))


def by(rows, key):
    return {r[key]: r for r in rows}


def test_cleaning_drops_incomplete_lines_and_calendar_drops_outside_days(mart):
    assert mart.clean_lines.count() == 7
    assert {r.line_id for r in mart.fact.select(F.col("sale_key")).join(
        mart.clean_lines.select(F.md5("line_id").alias("sale_key"), "line_id"), "sale_key").collect()} == {
        "L1", "L2", "L3", "L4", "L5", "L6"}


def test_fact_line_economics_and_targets(mart):
    rows = mart.fact.join(mart.clean_lines.select(F.md5("line_id").alias("sale_key"), "line_id"), "sale_key").collect()
    got = by(rows, "line_id")
    expected = {
        "L1": ("50.00", "80.00", "20.00", "100.00", "50.00", "-100.00"),
        "L2": ("1.01", "3.01", "-49.75", "4.02", "1.01", "-197.99"),
        "L3": ("50.00", "120.00", "20.00", "200.00", None, None),
        "L4": ("50.00", None, None, "200.00", None, None),
        "L5": ("50.00", "45.00", "10.00", "55.56", None, None),
        "L6": ("0.00", "0.00", "0.00", "0.00", None, None),
    }
    for lid, values in expected.items():
        r = got[lid]
        actual = (r.unit_price, r.cost, r.margin_pct, r.gross_sales, r.attainment_pct, r.target_gap)
        assert actual == tuple(None if v is None else Decimal(v) for v in values), lid
    flags = {lid: (r.is_loss, r.is_deep_discount, r.is_abnormal_delay, r.has_no_target, r.has_discount)
             for lid, r in got.items()}
    assert flags["L1"] == (False, False, False, False, False)
    assert flags["L2"] == (True, True, False, False, True)
    assert flags["L3"] == (False, False, True, True, True)
    assert flags["L4"] == (False, False, True, True, False)
    assert flags["L5"] == (False, False, False, True, True)
    assert flags["L6"] == (False, False, False, True, False)


def test_clean_text_is_normalized(mart):
    first = mart.clean_lines.where("line_id = 'L1'").first()
    assert (first.order_id, first.customer_id, first.product_id, first.segment) == ("O1", "C1", "PA", "CONSUMER")
    assert first.weekday == 4  # 2015-01-01 was a Thursday


def test_product_report(mart):
    rows = by(products.product_performance(mart.fact, mart.dim_date, mart.dim_product, AS_OF).collect(), "product_id")
    assert rows["PA"].revenue == Decimal("450.00")
    assert rows["PA"].realized_margin_pct == Decimal("11.11")
    assert rows["PC"].realized_margin_pct == Decimal("10.00")
    assert rows["PB"].realized_margin_pct == Decimal("-49.75")
    assert [rows[p].revenue_share_pct for p in ("PA", "PC", "PB")] == [Decimal("89.64"), Decimal("9.96"),
                                                                         Decimal("0.40")]
    assert [(rows[p].revenue_rank, rows[p].profit_rank, rows[p].quantity_rank) for p in ("PA", "PC", "PB")] == [
        (1, 1, 1), (2, 2, 3), (3, 3, 2)]
    assert [rows[p].revenue_30d for p in ("PA", "PC", "PB")] == [Decimal("150.00"), Decimal("0.00"),
                                                                   Decimal("0.00")]


def test_product_report_is_presented_by_revenue(mart):
    ordered = [r.product_id for r in products.product_performance(mart.fact, mart.dim_date, mart.dim_product,
                                                                  AS_OF).collect()]
    assert ordered == ["PA", "PC", "PB"]


def test_customer_report(mart):
    rows = by(customers.customer_analysis(mart.fact, mart.dim_date, mart.dim_customer, mart.dim_order,
                                          AS_OF).collect(), "customer_id")
    assert rows["C1"].revenue == Decimal("252.01")
    assert (rows["C1"].p25, rows["C1"].p50) == (37.5, 125.0)
    assert rows["C1"].p75 == pytest.approx(213.0025)
    assert [rows[c].status for c in ("C1", "C2", "C3", "C4")] == ["Active", "At risk", "Dormant", "Lost"]
    assert [rows[c].value_tier for c in ("C1", "C2", "C3", "C4")] == ["VIP", "Important", "Standard", "Occasional"]
    assert [rows[c].preferred_ship_mode for c in ("C1", "C2", "C3", "C4")] == ["Standard", "Express", "Standard",
                                                                               None]


def test_only_the_raw_customer_not_null_check_fails(mart):
    report = quality.quality_report(mart.tables()).collect()
    assert len(report) == 30
    failed = [(r.table_name, r.column_name, r.check, r.failures) for r in report if not r.passed]
    assert failed == [("raw_lines", "customer_id", "not_null", 1)]
