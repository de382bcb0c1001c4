"""The scorecard's distinct counts against sets of ids."""

import re
from collections import defaultdict
from itertools import combinations

from tillroll.operators.reports.sales import SPLITS, sales_scorecard

ROWS = [  # year, month, segment, zone, category, order, customer
    (2014, 1, "S", "N", "A", "o1", "c1"), (2014, 1, "S", "N", "B", "o1", "c1"), (2014, 2, "S", "N", "A", "o1", "c2"),
    (2014, 2, None, "N", "A", "o2", "c1"), (2014, 2, None, None, "A", "o2", "c1"), (2014, 2, None, None, "A", "o2", "c1"),
    (2014, 3, "T", "W", None, "o3", "c3"), (2015, 1, "S", "N", "B", "o1", "c1"), (2015, 1, "T", "N", "B", "o4", None),
    (2015, 1, "S", "W", "B", "o5", "c1"), (2015, 3, "S", "N", "B", "o5", "c1"), (2015, 3, "S", "W", "A", "o5", "c2"),
]


def test_ids_count_once_in_every_choice_of_splits(spark):
    lines = spark.createDataFrame(ROWS, "year int, month int, segment string, zone string, category string, order_id string, customer_id string")
    report = sales_scorecard(lines.selectExpr("*", "CAST(2 AS DECIMAL(15,2)) AS sales", "CAST(1 AS DECIMAL(15,2)) AS profit"))
    expected = defaultdict(lambda: (set(), set(), []))
    for year, *values, order, customer in ROWS:
        for n in range(5):
            for kept in combinations(range(4), n):
                key = (year, *[v if i in kept else None for i, v in enumerate(values)], *[i not in kept for i in range(4)])
                orders, customers, amounts = expected[key]
                orders.add(order)
                customers.update([customer] if customer else [])
                amounts.append(2)
    found = {tuple(r[c] for c in ["year", *SPLITS, *SPLITS.values()]): (r.orders, r.customers, r.revenue) for r in report.collect()}
    assert found == {key: (len(o), len(c), sum(a)) for key, (o, c, a) in expected.items()}
    copied = [line for line in report._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert copied and not any(re.search("(order|customer)_id#", line) for line in copied)
