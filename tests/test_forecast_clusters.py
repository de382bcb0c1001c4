"""Forecast: held-out accuracy.  Clusters: every customer at its nearest centre."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import clean, fact, load
from tillroll.operators.reports import forecast
from tillroll.sources import inputs


def test_forecast_beats_same_month_last_year_on_a_held_out_year(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    lines = fact.in_calendar(clean.clean_sales(load.load_order_lines(inputs.order_lines(spark, folder))))
    monthly = forecast.monthly_revenue(lines)
    predicted = forecast.sales_forecast(lines, 12, fit_until=(2014, 12))
    actual = monthly.where("year = 2015")
    naive = monthly.where("year = 2014").select("category", "segment", "month", F.col("revenue").alias("naive"))
    scored = actual.join(predicted, ["category", "segment", "year", "month"]).join(naive, ["category", "segment",
                                                                                         "month"])
    row = scored.agg(
        (F.sum(F.abs(F.col("revenue") - F.col("forecast_revenue"))) / F.sum("revenue")).alias("model"),
        (F.sum(F.abs(F.col("revenue") - F.col("naive"))) / F.sum("revenue")).alias("naive"),
    ).first()
    assert row.model < row.naive
    assert row.model < 0.15


def test_forecast_covers_the_next_twelve_months_of_every_group(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    result = jobs.sales_forecast(spark, folder)
    groups = jobs.clean_sales(spark, folder).where(
        "order_date BETWEEN DATE'2012-01-01' AND DATE'2015-12-31'").select("category", "segment").distinct().count()
    assert result.count() == 12 * groups
    assert {(r.year, r.month) for r in result.select("year", "month").distinct().collect()} == {
        (2016, m) for m in range(1, 13)}


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    return jobs.mart_for(spark, str(data_dir / "sf0.001"))
