"""Baskets turned into orders, against a loop that takes one basket and one line at a time."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from helpers import rows, table

from tablekeeper.plans import baskets, shop
from tablekeeper.sources import tables as S

NOW = dt.datetime(2027, 1, 1)


def place_one_by_one(t):
    """Baskets as (id, outcome, order, log entry, added, refused, total), and the next tables."""
    lines = {r[0]: r for r in t["rush_order_items"] if r[1] is not None}
    placed_by = {o[0]: o[1] for o in t["shop_orders"]}
    customers = {c[0] for c in t["shop_customers"]}
    order, log, item = (max((r[0] for r in t[name]), default=0) for name in ("shop_orders", "order_log", "order_items"))
    heads = {}
    for basket in sorted({r[1] for r in lines.values()}):
        if placed_by.get(basket) in customers:
            order, log = order + 1, log + 1
            heads[basket] = [order, log, 0, 0, Decimal("0.00")]
        else:
            heads[basket] = None
    stock, price = {p[0]: p[3] for p in t["shop_products"]}, {p[0]: p[2] for p in t["shop_products"]}
    items = []
    for key in sorted(lines):
        _, basket, product, quantity, _ = lines[key]
        head = heads[basket]
        if head is None:
            continue
        if product not in stock or not 1 <= quantity <= stock[product]:
            head[3] += 1
            continue
        stock[product] -= quantity
        item += 1
        items.append((item, head[0], product, quantity, price[product]))
        head[2] += 1
        head[4] += quantity * price[product]
    out = [(b, "created", *h[:4], h[4] if h[4] < 10**8 else None) if h else (b, "unknown_customer", *[None] * 5) for b, h in heads.items()]
    return out, items, stock


def check(spark, frames, work_dir):
    raw = {name: [tuple(r) for r in df.collect()] for name, df in frames.items()}
    want, items, stock = place_one_by_one(raw)
    result = baskets.place_baskets(frames, frames["rush_order_items"], NOW, f"{work_dir}/work")
    got = baskets.write_baskets(result, work_dir)
    assert rows(got) == rows(want)
    nxt = shop.read_snapshot(spark, f"{work_dir}/next")
    assert rows(nxt["order_items"]) == rows(raw["order_items"] + items)
    assert {r.product_id: r.stock_quantity for r in nxt["shop_products"].collect()} == stock
    placed = {r[2]: r for r in want if r[1] == "created"}
    new = [r for r in nxt["shop_orders"].collect() if r.order_id in placed]
    assert {r.order_id: (r.total_amount, r.order_date) for r in new} == {k: (r[6], NOW) for k, r in placed.items()}
    logged = {r.log_id: (r.order_id, r.action) for r in nxt["order_log"].collect()}
    assert {k: logged[k] for k in (r[3] for r in placed.values())} == {r[3]: (k, "create") for k, r in placed.items()}
    assert len(logged) == len(raw["order_log"]) + len(placed)
    return want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_baskets_of_stored_tables(spark, data_dir, work_dir, scale):
    assert check(spark, S.load_many(spark, os.path.join(data_dir, scale), [*S.SHOP, "order_log", "rush_order_items"]), work_dir)


def tables(spark, lines):
    return {
        "shop_customers": table(spark, "shop_customers", [(1, "Ann", "a", None)]),
        "shop_products": table(spark, "shop_products", [(1, "pen", Decimal("2.50"), 5), (2, "ink", Decimal("99999999.99"), 9)]),
        "shop_orders": table(spark, "shop_orders", [(10, 1, None, None), (11, 7, None, None), (12, None, None, None), (13, 1, None, None)]),
        "order_items": table(spark, "order_items", [(4, 10, 1, 1, Decimal("1.00"))]),
        "order_log": table(spark, "order_log", [(20, 10, 1, "create", None)]),
        "rush_order_items": table(spark, "rush_order_items", lines),
    }


def test_unknown_customers_take_no_stock_and_totals_may_overflow(spark, work_dir):
    one = Decimal("1.00")
    lines = [(1, 11, 1, 5, one), (2, 10, 1, 4, one), (3, 10, 1, 2, one), (4, 13, 1, 1, one), (4, 13, 1, 1, one), (5, 13, 2, 2, one),
             (6, 12, 1, 1, one), (7, 99, 1, 1, one), (8, None, 1, 1, one), (9, 10, None, 1, one), (10, 10, 1, 0, one)]
    want = check(spark, tables(spark, lines), work_dir)
    assert want[0] == (10, "created", 14, 21, 1, 3, Decimal("10.00"))
    assert want[3] == (13, "created", 15, 22, 2, 0, None)


def test_no_baskets(spark, work_dir):
    assert check(spark, tables(spark, []), work_dir) == []


def test_a_failed_run_delivers_nothing(spark, work_dir):
    t = tables(spark, [(1, 10, 1, 1, Decimal("1.00"))])
    result = baskets.place_baskets(t, t["rush_order_items"], NOW, f"{work_dir}/work")
    result["order_log"] = result["order_log"].selectExpr("*", "assert_true(false) AS broken")
    with pytest.raises(Exception, match="false"):
        baskets.write_baskets(result, work_dir)
    with pytest.raises(Exception, match="manifest"):
        shop.read_snapshot(spark, f"{work_dir}/next")
