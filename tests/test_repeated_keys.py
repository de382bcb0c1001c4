"""Rows whose key occurs once stay where they were read; only the others are compared."""

from pyspark.sql import functions as F

from tillroll.functions import repeated
from tillroll.operators.load import latest_per_key


def test_only_repeated_keys_are_moved(spark, monkeypatch):
    rows = spark.range(0, 800, 1, 4).selectExpr("IF(id % 100 = 7, NULL, CAST(id % 790 AS STRING)) AS k", "id AS at")
    expected = sorted(at for at in range(800) if at >= 10 or at == 7)  # 790 to 799 replace 0 to 9, but 7 has no key

    found = latest_per_key(rows, ["k"], ["at"]).select("at", F.spark_partition_id().alias("part")).collect()
    assert sorted(r["at"] for r in found) == expected
    assert all(r["part"] == r["at"] // 200 for r in found if 10 <= r["at"] < 790)
    monkeypatch.setattr(repeated, "MOST_SENT_MARKS", 3)  # too many to send: all rows are compared
    assert sorted(r["at"] for r in latest_per_key(rows, ["k"], ["at"]).collect()) == expected


def test_rows_stay_in_place_when_few_others_go(spark, monkeypatch):
    table = spark.range(0, 100, 1, 4).selectExpr("id AS a", "IF(id = 50, NULL, id % 7) AS b", "'text' AS payload")
    gone = spark.range(90, 5000).selectExpr("id AS a", "id % 7 AS b")
    left = repeated.without(table, gone, ["a", "b"]).select("a", F.spark_partition_id().alias("part")).collect()
    assert sorted((r["a"], r["part"]) for r in left) == [(a, a // 25) for a in range(90)]
    monkeypatch.setattr(repeated, "MOST_SENT_KEYS", 5)
    assert sorted(r["a"] for r in repeated.without(table, gone, ["a", "b"]).collect()) == list(range(90))
