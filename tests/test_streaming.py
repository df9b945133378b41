import datetime as dt
from decimal import Decimal as D

from helpers import rows, table
from tablekeeper.plans import shop

NOW = dt.datetime(2026, 6, 30, 12, 0, 0)


def _feed(spark, df, source, schema, parts):
    """Append ``parts`` (lists of rows) as separate files under ``source``."""
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)


def test_totals_take_only_added_items_and_the_sums_of_the_others(spark):
    orders = table(spark, "shop_orders", [(1, 1, NOW, D("0.00")), (2, 1, NOW, D("1.00")), (3, 1, NOW, D("2.00"))])
    sums = spark.createDataFrame([(1, D("20.00")), (2, D("7.00"))], "order_id long, _sum decimal(31,2)")
    added = table(spark, "order_items", [(8, 1, 1, 2, D("1.50")), (9, 3, 1, 1, D("4.00"))])
    found = shop.totals_with_added(orders, sums, added)
    assert {r.order_id: r.total_amount for r in found.collect()} == {1: D("23.00"), 2: D("1.00"), 3: D("4.00")}
