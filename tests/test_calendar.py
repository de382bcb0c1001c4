import datetime as dt

from tillroll.operators import calendar


def rows(spark, start, end, fn=calendar.dim_date):
    return {r.date_day: r for r in fn(calendar.range_of(spark, start, end)).collect()}


def test_iso_week_weekday_and_labels(spark):
    day = rows(spark, "2012-01-01", "2012-01-02")[dt.date(2012, 1, 1)]
    assert (day.week_of_year, day.week, day.weekday, day.weekday_name) == (52, 52, 7, "Sun")
    assert (day.year_month, day.year_quarter, day.month_name, day.month_label, day.quarter_label) == (
        "2012-01", "2012-Q1", "Jan", "01-Jan", "T1")
    assert day.is_weekend and not day.is_workday and day.is_month_start and not day.is_month_end


def test_month_and_year_steps_clamp_to_month_end(spark):
    got = rows(spark, "2012-02-29", "2012-03-31")
    assert got[dt.date(2012, 3, 31)].prev_month == dt.date(2012, 2, 29)
    assert got[dt.date(2012, 2, 29)].prev_year == dt.date(2011, 2, 28)
    assert got[dt.date(2012, 2, 29)].is_month_end


def test_range_is_inclusive_uncapped_and_empty_when_reversed(spark):
    assert calendar.date_spine(calendar.range_of(spark, "2012-01-01", "2015-12-31")).count() == 1461
    assert calendar.date_spine(calendar.range_of(spark, "2000-01-01", "2019-12-31")).count() == 7305
    assert calendar.date_spine(calendar.range_of(spark, "2015-01-02", "2015-01-01")).count() == 0


def test_sunday_zero_numbering(spark):
    got = {r.date_day: r for r in calendar.calendar_flags(
        calendar.date_spine(calendar.range_of(spark, "2015-01-03", "2015-01-05")), sunday_zero=True).collect()}
    sat, sun, mon = (got[dt.date(2015, 1, d)] for d in (3, 4, 5))
    assert (sat.weekday, sat.is_weekend, sat.is_workday) == (6, True, False)
    assert (sun.weekday, sun.is_weekend, sun.is_workday) == (0, False, False)
    assert (mon.weekday, mon.is_weekend, mon.is_workday) == (1, False, True)


def test_latest_run_sets_the_range(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("start_date", T.DateType()),
                           T.StructField("end_date", T.DateType())])
    runs = spark.createDataFrame([(1, dt.date(2010, 1, 1), dt.date(2010, 12, 31)),
                                  (2, dt.date(2012, 1, 1), dt.date(2012, 1, 10))], schema)
    assert calendar.date_spine(calendar.latest_run_range(runs)).count() == 10
