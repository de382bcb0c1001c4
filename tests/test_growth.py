"""Growth, coverage, the revenue bridge and recommendations on made-up lines worked out by hand."""

from decimal import Decimal

from tests.fixture_rows import D, delivered, fixture_targets, line
from tillroll.operators import clean, fact, load


def sold(n, day, sales, product="PA", quantity="1", discount="0", order=None, customer="C1"):
    return line(n, order or f"O{n}", day, day, "Standard", customer, "Consumer", product, sales, quantity, discount, "1.00")


def clean_lines(spark, *rows):
    return clean.clean_sales(load.load_order_lines(delivered(spark, list(rows))))


def test_coverage_of_a_month_with_returns(spark):
    lines = clean_lines(spark, sold(1, D(2015, 1, 1), "1000.00"), sold(2, D(2015, 1, 2), "-999.00"))
    targets = clean.clean_targets(load.load_sales_targets(fixture_targets(spark)))
    row = fact.target_coverage(lines, targets).first()
    assert (row.line_coverage_pct, row.revenue_coverage_pct) == (Decimal("50.00"), Decimal("100000.00"))


def test_margin_without_sales(spark):
    rows = spark.sql("SELECT CAST(p AS DECIMAL(15,2)) AS profit, CAST(s AS DECIMAL(15,2)) AS sales FROM VALUES (1, NULL), (1, 0), (NULL, 5), (1, 8) AS t(p, s)")
    assert [r[0] for r in rows.select(clean.margin_pct()).collect()] == [Decimal("0.00"), Decimal("0.00"), None, Decimal("12.50")]
