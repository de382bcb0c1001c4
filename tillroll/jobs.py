"""Runnable jobs: each takes a Spark session and a delivery folder.

A delivery folder holds the landed tables ``order_lines``, ``sales_targets``
and ``build_runs`` (see :mod:`tillroll.sources.inputs`).  Each job reads them,
runs one part of the mart and returns the result as a DataFrame.

Jobs that need the built mart share one build per folder and parameters:
the first such job loads the raw tables and writes every layer; later jobs
read the stored tables for as long as the input files are the same.  Where a job
has published another version of a table since, the build's own is put back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import audit, calendar, clean, dimensions, fact, history, load, quality
from tillroll.operators.reports import customers, growth, monthly, products, sales
from tillroll.plans import mart as mart_plan
from tillroll.plans import refresh as refresh_plan
from tillroll.plans.mart import BuildParams, Mart
from tillroll.schemas import LINE_KEY, TARGET_KEY
from tillroll.sources import inputs, keyed_tables
from tillroll.sources.catalog import BRONZE, GOLD, QUARANTINE, SILVER, SNAPSHOTS, publish_table

# The moment an earlier load took place, for the incremental-load jobs: rows
# delivered before it are already in the table, later rows form the new batch.
FIRST_LOAD_CUTOFF = dt.datetime(2014, 1, 1)

# Deliveries from then on are taken in by a refresh of the built mart.
LATE_DELIVERIES = dt.datetime(2015, 6, 1)

_BUILDS: dict[tuple[int, str, BuildParams], tuple[tuple, Mart]] = {}


def _still_built(spark: SparkSession, folder: str, params: BuildParams) -> Mart | None:
    """An earlier build, if its input files are still the same and its tables are still there."""
    state, built = _BUILDS.get((id(spark), folder, params), (None, None))
    if built is None or state != inputs.files_state(spark, folder, "order_lines", "sales_targets"):
        return None
    return built if mart_plan.put_back(spark, built) else None


def _build(spark: SparkSession, folder: str, params: BuildParams) -> Mart:
    state = inputs.files_state(spark, folder, "order_lines", "sales_targets")
    built = mart_plan.build_mart(spark, inputs.order_lines(spark, folder), inputs.sales_targets(spark, folder), params)
    _BUILDS[id(spark), folder, params] = state, built
    return built


def mart_for(spark: SparkSession, folder: str, params: BuildParams = BuildParams()) -> Mart:
    """The mart built from ``folder``; built now unless this process already built
    it from the same files."""
    return _still_built(spark, folder, params) or _build(spark, folder, params)


# --- loading -----------------------------------------------------------------


def load_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw line table: latest delivery per exact line id, NULL ids all kept."""
    if built := _still_built(spark, folder, BuildParams()):
        return built.raw_lines
    return publish_table(load.load_order_lines(inputs.order_lines(spark, folder)), BRONZE, "order_lines")


def load_sales_targets(spark: SparkSession, folder: str) -> DataFrame:
    if built := _still_built(spark, folder, BuildParams()):
        return built.raw_targets
    return publish_table(load.load_sales_targets(inputs.sales_targets(spark, folder)), BRONZE, "sales_targets")


def _split_at(delivered: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    from tillroll.functions.expressions import local_timestamp

    before = F.col("delivered_at") < local_timestamp(cutoff)
    return delivered.where(before), delivered.where(~before)


def high_water_filter(spark: SparkSession, folder: str, cutoff: dt.datetime = FIRST_LOAD_CUTOFF) -> DataFrame:
    """Delivered order-line rows newer than what an earlier load took in."""
    delivered = inputs.order_lines(spark, folder)
    loaded, _ = _split_at(delivered, cutoff)
    return load.high_water_filter(delivered, loaded, "delivered_at")


def _upserted(delivered: DataFrame, cutoff: dt.datetime, latest, key: list[str], name: str) -> DataFrame:
    """Load the rows delivered before ``cutoff``, then merge the later ones into the buckets that they touch."""
    first, batch = _split_at(delivered, cutoff)
    keyed_tables.create(latest(first), key, BRONZE, name)
    keyed_tables.upsert(latest(batch), key, BRONZE, name).write()
    return keyed_tables.read(delivered.sparkSession, BRONZE, name)


def upsert_sales(spark: SparkSession, folder: str, cutoff: dt.datetime = FIRST_LOAD_CUTOFF) -> DataFrame:
    return _upserted(inputs.order_lines(spark, folder), cutoff, load.load_order_lines, LINE_KEY, "order_lines_incremental")


def upsert_targets(spark: SparkSession, folder: str, cutoff: dt.datetime = FIRST_LOAD_CUTOFF) -> DataFrame:
    return _upserted(inputs.sales_targets(spark, folder), cutoff, load.load_sales_targets, TARGET_KEY, "sales_targets_incremental")


def refresh_changed_months(spark: SparkSession, folder: str, since: dt.datetime = LATE_DELIVERIES) -> DataFrame:
    """Build the mart from earlier deliveries, refresh it with the later ones, and tell which months were rewritten."""
    return refresh_plan.refreshed_months(spark, inputs.order_lines(spark, folder), inputs.sales_targets(spark, folder), since)


def table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver.clean_sales from the raw table, replacing it atomically."""
    raw = mart_for(spark, folder).raw_lines
    refreshed = publish_table(clean.clean_sales(raw), SILVER, "clean_sales")
    return refreshed.select("line_id", "order_id", "customer_id", "product_id", "sales", "source_file",
                            "file_row_number")


def report_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three report views, then select from the product view."""
    mart_for(spark, folder)
    mart_plan.publish_report_views(spark, mart_plan.DEFAULT_AS_OF)
    return mart_plan.read_view(spark, "product_performance").select("product_id", "revenue", "revenue_rank")


def mart_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Build every layer from the delivered rows and count each object."""
    built = _build(spark, folder, BuildParams())
    return mart_plan.build_summary(spark, built)


def replay_build_runs(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.plans.replay import replay_build_runs as replay

    return replay(spark, inputs.order_lines(spark, folder), inputs.sales_targets(spark, folder),
                  inputs.build_runs(spark, folder))


# --- cleaning ------------------------------------------------------------------


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return mart_for(spark, folder).clean_lines


def clean_targets(spark: SparkSession, folder: str) -> DataFrame:
    return mart_for(spark, folder).clean_targets


def _file_rows(spark: SparkSession, folder: str) -> DataFrame:
    delivered = inputs.order_lines(spark, folder)
    return clean.distinct_file_rows(delivered, [c for c in delivered.columns
                                                if c not in ("source_file", "file_row_number")])


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["source_file", "file_row_number"] + clean.UPPER_TEXT[:4] + ["segment"] + clean.TRIMMED_TEXT
    return clean.normalize_text(_file_rows(spark, folder).select(*cols))


def valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    return clean.valid_sales(_file_rows(spark, folder))


def shipping_delay(spark: SparkSession, folder: str) -> DataFrame:
    return clean.shipping_delay(_file_rows(spark, folder))


def line_economics(spark: SparkSession, folder: str) -> DataFrame:
    return clean.line_economics(_file_rows(spark, folder))


def line_flags(spark: SparkSession, folder: str) -> DataFrame:
    return clean.line_flags(_file_rows(spark, folder))


# --- calendar ------------------------------------------------------------------


def _run_range(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.latest_run_range(inputs.build_runs(spark, folder))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.date_spine(_run_range(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar of the latest scheduled build, written to the gold namespace."""
    return publish_table(calendar.dim_date(_run_range(spark, folder)), GOLD, "dim_date").orderBy("date_day")


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.calendar_attributes(date_spine(spark, folder))


def calendar_flags(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.calendar_flags(date_spine(spark, folder))


def calendar_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.calendar_offsets(date_spine(spark, folder))


def calendar_sunday_zero(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.calendar_flags(date_spine(spark, folder), sunday_zero=True)


# --- dimensions and fact -------------------------------------------------------------


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return mart_for(spark, folder).dim_customer


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return mart_for(spark, folder).dim_product


def dim_order(spark: SparkSession, folder: str) -> DataFrame:
    return mart_for(spark, folder).dim_order


def dim_customer_latest(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_customer_latest(mart_for(spark, folder).clean_lines)


def dim_product_latest(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_product_latest(mart_for(spark, folder).clean_lines)


def dim_order_latest(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_order_latest(mart_for(spark, folder).clean_lines)


def target_lookup(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_for(spark, folder)
    return fact.target_lookup(m.clean_lines, m.clean_targets)


def target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_for(spark, folder)
    return fact.target_attainment(m.clean_lines, m.clean_targets)


def targets_by_month(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_for(spark, folder)
    return fact.targets_by_month(m.clean_lines, m.clean_targets, m.params.start, m.params.end)


def target_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_for(spark, folder)
    return fact.target_coverage(m.clean_lines, m.clean_targets, m.params.start, m.params.end)


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    return mart_for(spark, folder).fact


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_for(spark, folder)
    return fact.star_join(m.fact, m.dim_date, m.dim_customer, m.dim_order, m.dim_product)


# --- monthly report --------------------------------------------------------------


def _monthly_frames(spark: SparkSession, folder: str):
    m = mart_for(spark, folder)
    return m.fact, m.dim_date, m.dim_customer, m.dim_order, m.dim_product


def monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report as published in the analytics namespace."""
    mart_for(spark, folder)
    mart_plan.publish_report_views(spark, mart_plan.DEFAULT_AS_OF)
    return mart_plan.read_view(spark, "monthly_performance")


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_totals(*_monthly_frames(spark, folder))


def monthly_averages(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_averages(*_monthly_frames(spark, folder))


def monthly_targets(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_targets(*_monthly_frames(spark, folder))


def monthly_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_flag_counts(*_monthly_frames(spark, folder))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_growth(*_monthly_frames(spark, folder))


def monthly_growth_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_growth_calendar(*_monthly_frames(spark, folder))


# --- product report ----------------------------------------------------------------


def _product_frames(spark: SparkSession, folder: str):
    m = mart_for(spark, folder)
    return m.fact, m.dim_date, m.dim_product, m.params.as_of


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    mart_for(spark, folder)
    mart_plan.publish_report_views(spark, mart_plan.DEFAULT_AS_OF)
    return mart_plan.read_view(spark, "product_performance")


def product_totals(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_totals(*_product_frames(spark, folder))


def product_margins(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_margins(*_product_frames(spark, folder))


def product_recent_sales(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_recent_sales(*_product_frames(spark, folder))


def product_activity(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_activity(*_product_frames(spark, folder))


def product_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_ranks(*_product_frames(spark, folder))


def product_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_revenue_share(*_product_frames(spark, folder))


# --- customer report -------------------------------------------------------------------


def _customer_frames(spark: SparkSession, folder: str):
    m = mart_for(spark, folder)
    return m.fact, m.dim_date, m.dim_customer, m.dim_order, m.params.as_of


def customer_analysis(spark: SparkSession, folder: str) -> DataFrame:
    mart_for(spark, folder)
    mart_plan.publish_report_views(spark, mart_plan.DEFAULT_AS_OF)
    return mart_plan.read_view(spark, "customer_analysis")


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm(*_customer_frames(spark, folder))


def customer_ship_mode(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_ship_mode(*_customer_frames(spark, folder))


def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_lifetime(*_customer_frames(spark, folder))


def customer_recency(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_recency(*_customer_frames(spark, folder))


def customer_value_tier(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_value_tier(*_customer_frames(spark, folder))


def customer_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_for(spark, folder)
    return customers.customer_quartiles(m.fact, m.dim_customer)


def approx_customer_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_for(spark, folder)
    return customers.approx_customer_quartiles(m.fact, m.dim_customer)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue by month of first order and months since."""
    m = mart_for(spark, folder)
    return customers.customer_cohorts(fact.in_calendar(m.clean_lines, m.params.start, m.params.end))


def customer_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_for(spark, folder)
    return customers.customer_status_by_month(m.fact, m.dim_date)


def approx_monthly_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_for(spark, folder)
    return monthly.approx_monthly_distinct_customers(fact.in_calendar(m.clean_lines, m.params.start, m.params.end))


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue forecast for the twelve months after the calendar, per category and segment."""
    from tillroll.operators.reports import forecast

    m = mart_for(spark, folder)
    return forecast.sales_forecast(fact.in_calendar(m.clean_lines, m.params.start, m.params.end))


def rfm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customers grouped into value segments by k-means on recency, frequency and value."""
    from tillroll.operators.reports import clusters

    m = mart_for(spark, folder)
    return clusters.rfm_clusters(m.fact, m.params.as_of)


# --- sales reports and history ---------------------------------------------------------


def _calendar_lines(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_for(spark, folder)
    return fact.in_calendar(m.clean_lines, m.params.start, m.params.end)


def target_achievement(spark: SparkSession, folder: str) -> DataFrame:
    return sales.target_achievement(_calendar_lines(spark, folder), inputs.sales_targets(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return sales.products_bought_together(_calendar_lines(spark, folder))


def sales_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_scorecard(_calendar_lines(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return growth.revenue_bridge(_calendar_lines(spark, folder), dim_product_latest(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return growth.product_recommendations(_calendar_lines(spark, folder))


def order_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered version of each line, written to the snapshots namespace."""
    return publish_table(history.order_line_history(inputs.order_lines(spark, folder)), SNAPSHOTS, "order_line_history")


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return history.revenue_restatements(inputs.order_lines(spark, folder), inputs.build_runs(spark, folder))


# --- checks and audits ---------------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(mart_for(spark, folder).tables())


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(mart_for(spark, folder).tables())


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_relationships(mart_for(spark, folder).tables())


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(mart_for(spark, folder).tables())


def stored_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.store_failures(mart_for(spark, folder).tables())


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that never reach the fact, written to the quarantine namespace."""
    m = mart_for(spark, folder)
    return publish_table(audit.rejected_lines(m.raw_lines, m.params.start, m.params.end), QUARANTINE,
                         "rejected_lines")


def load_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_for(spark, folder)
    return audit.load_audit_by_file(inputs.order_lines(spark, folder), m.raw_lines, m.clean_lines)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    m = mart_for(spark, folder)
    reports = mart_plan.report_frames(m)
    return audit.revenue_reconciliation(
        fact.in_calendar(m.clean_lines, m.params.start, m.params.end),
        m.fact,
        reports["monthly_performance"],
        reports["product_performance"],
        reports["customer_analysis"],
    )


def affected_months(spark: SparkSession, folder: str, watermark: dt.datetime = FIRST_LOAD_CUTOFF) -> DataFrame:
    return audit.affected_months(inputs.order_lines(spark, folder), watermark)
