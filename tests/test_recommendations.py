"""Pairs of products against a plain count over every order, with bulk orders that hold most products."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from helpers import rows

from tablekeeper.plans import recommendations
from tablekeeper.plans.recommendations import products_bought_together


@pytest.mark.parametrize("bulk_orders", [0, 1, 4])
@pytest.mark.parametrize("min_orders", [1, 2, 3])
def test_equals_a_plain_count(spark, work_dir, bulk_orders, min_orders):
    pick = random.Random(bulk_orders)
    orders = {n: set(pick.sample(range(30), pick.randint(1, 4))) for n in range(40)}
    orders |= {100 + n: set(pick.sample(range(40), 15 + 5 * n)) for n in range(bulk_orders)}
    held = [(order, product) for order, products in orders.items() for product in products]
    items = spark.createDataFrame(held + held[:20] + [(None, 1), (1, None)], "order_id long, product_id long")
    single = Counter(product for _, product in held)
    pairs = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    want = [(a, b, n, single[a], single[b]) for (a, b), n in pairs.items() if n >= min_orders]
    assert rows(products_bought_together(items, work_dir, min_orders, small_order=6)) == rows(want)


@pytest.mark.parametrize("few_pairs", [0, 100])
def test_a_pair_that_small_and_large_orders_hold_once_each(spark, work_dir, monkeypatch, few_pairs):
    monkeypatch.setattr(recommendations, "FEW_PAIRS", few_pairs)
    held = [(1, 1), (1, 2), (2, 1), (2, 3), *((3, product) for product in (1, 2, 4, 5, 6))]
    items = spark.createDataFrame(held, "order_id long, product_id long")
    assert rows(products_bought_together(items, work_dir, 2, small_order=1)) == [(1, 2, 2, 3, 2)]
    assert rows(products_bought_together(items, f"{work_dir}/other", 2, small_order=2)) == [(1, 2, 2, 3, 2)]


def test_products_of_small_orders_are_dealt_once_for_both_sides_of_a_pair(spark):
    held = spark.range(400).selectExpr("id % 100 AS order_id", "id AS product_id")
    pairs = recommendations._pairs_in_small_orders(held)
    assert len(pairs.collect()) == 600
    assert "ReusedExchange" in pairs._jdf.queryExecution().executedPlan().toString()


def test_no_items(spark, work_dir):
    assert products_bought_together(spark.createDataFrame([], "order_id long, product_id long"), work_dir).isEmpty()


def test_more_rows_are_paired_in_more_tasks(spark, capsys, monkeypatch):
    monkeypatch.setattr(recommendations, "TASK_ROWS", 10)
    held = spark.range(400).selectExpr("id % 100 AS order_id", "id AS product_id")
    recommendations._pairs_in_orders(held, 6).explain()
    assert re.search(r"hashpartitioning\(order_id#\d+L, part#\d+L, 40\)", capsys.readouterr().out)
