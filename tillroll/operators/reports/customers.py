"""Customer analysis: recency, frequency, value, preferred ship mode,
lifetime, activity status and value tier per customer attribute combination.

Rows are the fact joined to the customer, order and calendar dimensions
(duplicate dimension keys multiply rows), grouped by the seven customer
columns.  Value tiers compare revenue with the quartiles of revenue per
customer id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import exact_decimal_ratio
from tillroll.functions.ranking import exact_percentiles
from tillroll.operators.reports import templates

CUSTOMER_KEYS = ["customer_id", "customer_name", "segment", "city", "region", "country", "zone"]
RFM = [
    "recency_date", "order_count", "revenue", "total_profit", "total_quantity", "product_count",
    "avg_line_sales", "avg_unit_price", "avg_discount",
]
SHIP_MODE = ["preferred_ship_mode"]
LIFETIME = ["first_order", "last_order", "lifetime_days"]
RECENCY = ["recency_date", "status"]
VALUE_TIER = ["revenue", "p25", "p50", "p75", "value_tier"]

DEFAULT_AS_OF = dt.date(2015, 12, 31)

# Activity status by days since the last order: (upper bound in days, label).
STATUS_BANDS = [(30, "Active"), (90, "At risk"), (180, "Dormant")]
LOST = "Lost"
STATUSES = [label for _, label in STATUS_BANDS] + [LOST]


def customer_figures(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_order: DataFrame,
    as_of: dt.date | str | None = DEFAULT_AS_OF,
) -> DataFrame:
    """All columns of the customer report but quartiles and tier, unordered.
    ``as_of`` is "today" for the activity status (the current date when None)."""
    return templates.run(
        "customer_figures",
        {"fact": fact, "dim_date": dim_date, "dim_customer": dim_customer, "dim_order": dim_order},
        as_of,
    )


def customer_analysis(fact, dim_date, dim_customer, dim_order, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every customer with the value tier, presented by revenue descending."""
    frames = {"fact": fact, "dim_date": dim_date, "dim_customer": dim_customer, "dim_order": dim_order}
    quartiles = customer_quartiles(fact, dim_customer)
    return templates.run("customer_analysis", frames | {"customer_quartiles": quartiles}, as_of).orderBy(F.desc("revenue"))


def _part(columns: list[str]):
    def query(fact, dim_date, dim_customer, dim_order, as_of=DEFAULT_AS_OF) -> DataFrame:
        return customer_figures(fact, dim_date, dim_customer, dim_order, as_of).select(*CUSTOMER_KEYS, *columns)

    return query


customer_rfm = _part(RFM)
customer_ship_mode = _part(SHIP_MODE)
customer_lifetime = _part(LIFETIME)
customer_recency = _part(RECENCY)


def customer_value_tier(fact, dim_date, dim_customer, dim_order, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customer_analysis(fact, dim_date, dim_customer, dim_order, as_of).select(*CUSTOMER_KEYS, *VALUE_TIER)


def revenue_per_customer(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Sum of sales per customer id over the fact joined to the customer
    dimension (an id with k dimension rows counts its lines k times)."""
    times = dim_customer.groupBy("customer_id").agg(F.count(F.lit(1)).cast("decimal(9,0)").alias("times"))
    spent = fact.groupBy("customer_id").agg(F.sum("sales").alias("spent"))
    return spent.join(times, "customer_id").select("customer_id", (F.col("spent") * F.col("times")).alias("total"))


def customer_quartiles(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row: p25, p50, p75 of revenue per customer, interpolated linearly
    between order statistics; all NULL when there is no customer.

    Exact, with the totals ranked across range partitions rather than
    gathered into one task (see :func:`tillroll.functions.ranking.exact_percentiles`).
    """
    totals = revenue_per_customer(fact, dim_customer)
    return exact_percentiles(totals, "total", ["customer_id"], [0.25, 0.5, 0.75]).select(
        F.col("p0").alias("p25"), F.col("p1").alias("p50"), F.col("p2").alias("p75")
    )


def approx_customer_quartiles(fact: DataFrame, dim_customer: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row of approximate quartiles for very many customers.

    Each value is one of the per-customer totals whose rank is within
    n / ``accuracy`` of the exact rank; the sketches merge without ever
    holding all totals in one place.
    """
    q = F.percentile_approx(F.col("total").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return revenue_per_customer(fact, dim_customer).agg(q.alias("q")).select(
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def status_of(days: Column) -> Column:
    """Activity status for a number of days since the last order."""
    expr = None
    for bound, label in STATUS_BANDS:
        expr = F.when(days <= bound, label) if expr is None else expr.when(days <= bound, label)
    return expr.otherwise(LOST)


def customer_status_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Customers per activity status at every month end of the calendar.

    Instead of pairing every customer with every month end, each customer's
    monthly last order opens a run of month ends during which it is that
    customer's latest order; each status band of that run becomes a +1 and a
    -1 at its first and after its last month end.  Summing those changes over
    month ends gives the counts, so the work grows with customer-months that
    have orders, not with customers times months.
    """
    month_ends = dim_date.where("is_month_end").select(F.col("date_day").alias("month_end"))
    last_per_month = fact.groupBy("customer_id", F.last_day("date_key").alias("me")).agg(
        F.max("date_key").alias("last_order")
    )
    w = Window.partitionBy("customer_id").orderBy("me")
    runs = last_per_month.withColumn("next_me", F.lead("me").over(w))
    lows = [0] + [bound + 1 for bound, _ in STATUS_BANDS]
    highs = [bound for bound, _ in STATUS_BANDS] + [None]
    bands = F.array(
        *[
            F.struct(
                F.lit(label).alias("status"),
                F.date_add("last_order", lo).alias("lo"),
                (F.date_add("last_order", hi + 1) if hi is not None else F.lit(None).cast("date")).alias("past_hi"),
            )
            for label, lo, hi in zip(STATUSES, lows, highs)
        ]
    )
    pieces = runs.select("me", "next_me", F.explode(bands).alias("b")).select(
        F.col("b.status").alias("status"),
        F.last_day(F.greatest(F.col("b.lo"), F.col("me"))).alias("start"),
        F.least(F.last_day(F.col("b.past_hi")), F.col("next_me")).alias("stop"),
    )
    pieces = pieces.where(F.col("stop").isNull() | (F.col("start") < F.col("stop")))
    deltas = (
        pieces.select(F.col("start").alias("month_end"), "status", F.lit(1).alias("d"))
        .unionByName(
            pieces.where(F.col("stop").isNotNull()).select(F.col("stop").alias("month_end"), "status", F.lit(-1).alias("d"))
        )
        .groupBy("month_end", "status")
        .agg(F.sum("d").alias("d"))
    )
    grid = month_ends.select("month_end", F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("status"))
    running = Window.partitionBy("status").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        grid.join(deltas, ["month_end", "status"], "left")
        .withColumn("customers", F.sum(F.coalesce("d", F.lit(0))).over(running))
        .where(F.col("customers") > 0)
    )
    return counted.select("month_end", "status", F.col("customers").cast("bigint").alias("customers"))


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Customers and revenue retained, by month of first order and months since.

    Lines are added up per customer and month first; a customer's months are few,
    so finding the first one needs no window over lines.
    """
    monthly = lines.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales").alias("sales"))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = (
        monthly.join(first, "customer_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("sales").cast("decimal(25,2)").alias("revenue"))
    )
    start = cohorts.where("months_since = 0").select(
        "cohort_month", F.col("customers").alias("cohort_size"), F.col("revenue").alias("first_revenue")
    )
    share = exact_decimal_ratio(F.col("customers"), F.col("cohort_size"), times=100)
    kept = F.when(F.col("first_revenue") > 0, exact_decimal_ratio(F.col("revenue"), F.col("first_revenue"), times=100))
    return cohorts.join(start, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "customers", share.cast("decimal(20,2)").alias("customers_pct"),
        "revenue", kept.cast("decimal(20,2)").alias("revenue_pct"),
    )
