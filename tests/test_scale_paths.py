"""Queries built for large histories: exact where exactness is promised,
within their error bounds where they approximate, and plans without Python
evaluation or Cartesian products."""

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.reports import customers


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_approx_quartiles_are_within_rank_error(spark, folder):
    mart = jobs.mart_for(spark, folder)
    totals = sorted(r.total for r in customers.revenue_per_customer(mart.fact, mart.dim_customer).collect())
    n = len(totals)
    approx = jobs.approx_customer_quartiles(spark, folder).first()
    for p, value in zip((0.25, 0.5, 0.75), (approx.p25, approx.p50, approx.p75)):
        ranks = [i for i, t in enumerate(totals) if float(t) == value]
        assert ranks, "an approximate quartile is one of the totals"
        assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1
    assert approx.p25 <= approx.p50 <= approx.p75


def test_approx_distinct_customers_within_bounds(spark, folder):
    mart = jobs.mart_for(spark, folder)
    lines = mart.clean_lines.where("order_date BETWEEN DATE'2012-01-01' AND DATE'2015-12-31'")
    exact = {(r.year_month, r.segment): r.n for r in lines.groupBy(
        F.date_format("order_date", "yyyy-MM").alias("year_month"), "segment").agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    approx = {(r.year_month, r.segment): r.customers for r in jobs.approx_monthly_distinct_customers(
        spark, folder).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("name", ["monthly_totals", "product_totals", "customer_rfm", "sales_fact",
                                  "customer_status_by_month", "quality_report"])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, folder, name):
    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_status_by_month_counts_match_a_direct_count(spark, folder):
    mart = jobs.mart_for(spark, folder)
    got = {(r.month_end, r.status): r.customers for r in jobs.customer_status_by_month(spark, folder).collect()}
    month_ends = [r.date_day for r in mart.dim_date.where("is_month_end").collect()]
    dates = {}
    for r in mart.fact.select("customer_id", "date_key").distinct().collect():
        dates.setdefault(r.customer_id, []).append(r.date_key)
    expected = {}
    for end in month_ends:
        for days in dates.values():
            before = [d for d in days if d <= end]
            if not before:
                continue
            n = (end - max(before)).days
            status = "Active" if n <= 30 else "At risk" if n <= 90 else "Dormant" if n <= 180 else "Lost"
            expected[(end, status)] = expected.get((end, status), 0) + 1
    assert got == expected


def test_ordered_positions_match_a_sort_even_with_a_hot_value(spark):
    import random

    from tillroll.functions.ranking import ordered_positions

    rng = random.Random(7)
    rows = [(i, 500 if i % 3 == 0 else rng.randint(0, 1000), None if i % 97 == 0 else rng.random()) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, v long, w double")
    ranked = ordered_positions(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], "pos", partitions=7)
    got = {r.id: r.pos for r in ranked.collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}
    by_w = ordered_positions(df, [F.col("w").desc_nulls_last(), F.col("id").asc()], "pos", partitions=5)
    order = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
    assert {r.id: r.pos for r in by_w.collect()} == {r[0]: i + 1 for i, r in enumerate(order)}


def test_exact_percentiles_interpolate_like_percentile_cont(spark):
    import random

    import numpy as np

    from tillroll.functions.ranking import exact_percentiles

    rng = random.Random(11)
    values = [round(rng.uniform(0, 100), 2) for _ in range(999)] + [42.0] * 500 + [None] * 20
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = exact_percentiles(df, "v", ["id"], [0.25, 0.5, 0.75, 0.9]).first()
    present = np.array([v for v in values if v is not None])
    for i, p in enumerate([0.25, 0.5, 0.75, 0.9]):
        assert got[f"p{i}"] == pytest.approx(float(np.percentile(present, p * 100)), abs=1e-9)
    empty = exact_percentiles(df.where("v IS NULL"), "v", ["id"], [0.5]).first()
    assert empty.p0 is None


def test_published_reports_rank_no_table_in_one_task(spark, data_dir):
    for name, column in {"product_performance": "revenue_rank", "customer_analysis": "value_tier"}.items():
        report = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert column in report.columns and "Window" not in plan and "percentile" not in plan


def test_row_order_of_calendar_and_reports(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    days = [r.date_day for r in jobs.dim_date(spark, folder).collect()]
    months = [(r.year, r.month, r.revenue) for r in jobs.monthly_performance(spark, folder).collect()]
    customers_by_revenue = [r.revenue for r in jobs.customer_analysis(spark, folder).where("revenue IS NOT NULL").collect()]
    assert days == sorted(days) and len(days) > 365
    assert months == sorted(months, reverse=True) and len(set(months)) > 12
    assert customers_by_revenue == sorted(customers_by_revenue, reverse=True) and len(customers_by_revenue) > 12
