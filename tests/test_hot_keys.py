"""Joins with one key that holds half of the rows."""

import pytest
from pyspark.sql import functions as F

from helpers import rows

from tablekeeper.operators import allocation, hot_keys
from tablekeeper.plans import shop


@pytest.mark.parametrize("how", ["inner", "left"])
def test_equals_a_plain_join(spark, how):
    asked = spark.range(400).selectExpr("id AS seq", "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 50 = 1 THEN NULL ELSE id END AS k")
    named = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (None, "d")], "k long, name string")
    assert rows(hot_keys.join_hot(asked, named, "k", how, hot_rows=20).select("seq", "k", "name")) == rows(asked.join(named, "k", how).select("seq", "k", "name"))


def test_half_of_the_requests_on_one_product_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_ROWS", 500)
    # Plain shuffled joins, so that only the join itself can even the tasks out.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        asked = spark.range(20_000).selectExpr("id AS seq", "id AS order_id", "IF(id % 2 = 0, 1, id) AS product_id", "1 AS quantity")
        checked = shop.validate_order_items(asked.select("order_id"), asked.select("product_id"), asked)
        sizes = [r["count"] for r in checked.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 20_000 and checked.where("NOT accepted").isEmpty()
        assert max(sizes) < 3 * sorted(sizes)[len(sizes) // 2]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_allocation_with_hot_products_equals_allocation_without(spark, monkeypatch):
    asked = spark.range(3000).selectExpr("id AS seq", "IF(id % 2 = 0, 1, id % 7) AS product_id", "CAST(1 + id % 5 AS int) AS quantity")
    products = spark.range(7).selectExpr("id AS product_id", "CAST(IF(id = 3, 100000, 1000) AS int) AS stock_quantity")
    want = rows(allocation.allocate(asked, products))
    monkeypatch.setattr(hot_keys, "HOT_ROWS", 100)
    assert rows(allocation.allocate(asked, products)) == want
