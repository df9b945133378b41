import datetime as dt
import glob
import os
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from helpers import duck, rows, table

from tablekeeper import runtime
from tablekeeper.functions import text
from tablekeeper.operators import allocation
from tablekeeper.plans import shop
from tablekeeper.plans.sql import reference_sql

NOW = dt.datetime(2026, 6, 30, 12, 0, 0)


def shop_tables(spark):
    """Four customers, five products, three orders with items (made-up names)."""
    customers = table(spark, "shop_customers", [(i, f"Customer {i}", f"c{i}@x", D("1000.00")) for i in range(1, 5)])
    products = table(spark, "shop_products", [(i, f"Product {i}", D(f"{i}0.00"), 5) for i in range(1, 6)])
    orders = table(spark, "shop_orders", [(1, 1, NOW, D("0.00")), (2, 2, NOW, None), (3, 3, NOW, D("99.00"))])
    items = table(spark, "order_items", [
        (1, 1, 1, 2, D("10.00")), (2, 1, 2, 1, D("20.00")), (2, 1, 2, 1, D("20.00")),  # a repeated load
        (3, 2, 3, 1, D("30.00")), (4, None, 1, 1, D("10.00")), (5, 77, 1, 1, D("10.00")),
    ])
    return {"shop_customers": customers, "shop_products": products, "shop_orders": orders, "order_items": items}


def test_order_totals_and_stale(spark):
    t = shop_tables(spark)
    got = rows(shop.order_totals(t["shop_orders"], t["order_items"]))
    assert got == [(1, "40.00"), (2, "30.00"), (3, "0.00")]
    assert got == duck(reference_sql("order_totals"), t)
    stale = rows(shop.stale_order_totals(t["shop_orders"], t["order_items"]))
    assert stale == [(1, "0.00", "40.00"), (2, None, "30.00"), (3, "99.00", "0.00")]


def test_order_total_out_of_range_is_null(spark):
    orders = table(spark, "shop_orders", [(1, 1, NOW, D("0.00"))])
    items = table(spark, "order_items", [(1, 1, 1, 2_000_000_000, D("99999.00"))])
    assert rows(shop.order_totals(orders, items)) == [(1, None)]


def test_order_total_sql_function(spark):
    t = shop_tables(spark)
    shop.register_order_total(spark, t["order_items"])
    got = spark.sql("SELECT order_total(1) AS a, order_total(3) AS b, order_total(999) AS c, "
                    "order_total(CAST(NULL AS BIGINT)) AS d").first()
    assert (got.a, got.b, got.c, got.d) == (D("40.00"), D("0.00"), D("0.00"), None)


def test_create_orders_and_log(spark):
    t = shop_tables(spark)
    requests = spark.createDataFrame([(10, 2), (11, None), (12, 99), (13, 2)], "seq long, customer_id long")
    result = shop.create_orders(t["shop_orders"], t["shop_customers"], requests, NOW)
    assert rows(result["outcomes"]) == [(10, 2, "created", 4), (11, None, "unknown_customer", None),
                                        (12, 99, "unknown_customer", None), (13, 2, "created", 5)]
    assert rows(result["log_entries"]) == [(1, 4, 2, "create", NOW), (2, 5, 2, "create", NOW)]
    assert rows(result["new_orders"]) == [(4, 2, NOW, "0.00"), (5, 2, NOW, "0.00")]


def test_audit_log_numbers_orders(spark):
    t = shop_tables(spark)
    got = shop.audit_orders(t["shop_orders"], NOW)
    assert rows(got) == duck(reference_sql("order_audit_entries").replace("2026-06-30 12:00:00", str(NOW)), t)


def test_guards_in_order(spark):
    t = shop_tables(spark)
    requests = spark.createDataFrame(
        [(1, 99, 99, 0), (2, 1, 99, 0), (3, 1, 1, 0), (4, 1, 1, -2), (5, 1, 1, None), (6, 1, 1, 3), (7, None, 1, 1)],
        "seq long, order_id long, product_id long, quantity int")
    got = {r.seq: r.reason for r in shop.validate_order_items(t["shop_orders"], t["shop_products"], requests).collect()}
    assert got == {1: "unknown_order", 2: "unknown_product", 3: "non_positive_quantity",
                   4: "non_positive_quantity", 5: "null_quantity", 6: None, 7: "unknown_order"}


def sequential_allocation(stock: dict[int, int], requests: list[tuple[int, int, int]]):
    remaining = dict(stock)
    out = []
    for seq, product, q in sorted(requests):
        ok = q <= remaining[product]
        if ok:
            remaining[product] -= q
        out.append((seq, product, q, ok, remaining[product]))
    return out


def test_allocation_worked_example(spark):
    products = table(spark, "shop_products", [(1, "P", D("1.00"), 10)])
    requests = spark.createDataFrame([(1, 1, 6), (2, 1, 6), (3, 1, 3), (4, 1, 1), (5, 1, 1)],
                                     "seq long, product_id long, quantity int")
    got = [(r.granted, r.stock_after) for r in allocation.allocate(requests, products).orderBy("seq").collect()]
    assert got == [(True, 4), (False, 4), (True, 1), (True, 0), (False, 0)]


@settings(max_examples=15, deadline=None)
@given(
    stock=st.lists(st.integers(min_value=0, max_value=12), min_size=1, max_size=4),
    asks=st.lists(st.tuples(st.integers(min_value=0, max_value=3), st.integers(min_value=1, max_value=8)),
                  min_size=1, max_size=40),
)
def test_allocation_matches_sequential_model(spark, stock, asks):
    stock_map = {i + 1: s for i, s in enumerate(stock)}
    requests = [(seq * 7 + 3, (p % len(stock)) + 1, q) for seq, (p, q) in enumerate(asks)]
    products = table(spark, "shop_products", [(k, "P", D("1.00"), v) for k, v in stock_map.items()])
    req = spark.createDataFrame(requests, "seq long, product_id long, quantity int").repartition(3)
    decided = allocation.allocate(req, products)
    assert rows(decided) == rows(sequential_allocation(stock_map, requests))
    summary = {r.product_id: r for r in allocation.stock_after_allocation(products, decided).collect()}
    for k, v in stock_map.items():
        assert summary[k].final_stock >= 0
        assert summary[k].granted_units + summary[k].final_stock == v


@settings(max_examples=8, deadline=None)
@given(
    stock=st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=3),
    asks=st.lists(st.tuples(st.integers(min_value=0, max_value=2), st.integers(min_value=1, max_value=9)),
                  min_size=1, max_size=60),
    fold_rows=st.sampled_from([0, 2, 5]),
)
def test_allocation_in_parallel_rounds_matches_sequential_model(spark, stock, asks, fold_rows):
    """Products with more undecided requests than ``fold_rows`` are narrowed in parallel rounds first."""
    stock_map = {i + 1: s for i, s in enumerate(stock)}
    requests = [(seq * 5 + 1, (p % len(stock)) + 1, q) for seq, (p, q) in enumerate(asks)]
    products = table(spark, "shop_products", [(k, "P", D("1.00"), v) for k, v in stock_map.items()])
    req = spark.createDataFrame(requests, "seq long, product_id long, quantity int").repartition(2)
    decided = allocation.allocate(req, products, fold_rows=fold_rows)
    assert rows(decided) == rows(sequential_allocation(stock_map, requests))


def test_allocation_writes_each_request_at_most_once(spark):
    """However many rounds a much wanted product takes, what is written in between doesn't grow with them."""
    written = lambda: {f for f in glob.glob(f"{spark.sparkContext.getCheckpointDir()}/**", recursive=True) if os.path.isfile(f)}
    products = table(spark, "shop_products", [(1, "P", D("1.00"), 300)])
    asks = [(i, 1, 1 + (400 - i) // 20) for i in range(1, 400)]
    req = spark.createDataFrame(asks, "seq long, product_id long, quantity int")
    runtime.checkpoint_root(spark)
    before = written()
    decided = rows(allocation.allocate(req, products, fold_rows=20))
    made = written() - before
    assert not [f for f in made if "/rdd-" in f]
    assert sum(pq.read_metadata(f).num_rows for f in made if f.endswith(".parquet")) <= len(asks)
    assert decided == rows(sequential_allocation({1: 300}, asks))


def test_allocation_rounds_on_one_hot_product(spark):
    """One product with most requests and far too little stock; every round must agree with the loop."""
    requests = [(i, 1 if i % 10 else 2, (i * 7) % 9 + 1) for i in range(1, 400)]
    stock_map = {1: 150, 2: 40}
    products = table(spark, "shop_products", [(k, "P", D("1.00"), v) for k, v in stock_map.items()])
    req = spark.createDataFrame(requests, "seq long, product_id long, quantity int").repartition(3)
    decided = allocation.allocate(req, products, fold_rows=10)
    assert rows(decided) == rows(sequential_allocation(stock_map, requests))


def test_allocation_takes_counts_that_include_refused_requests(spark):
    """Product 9 is unknown and some requests name none, so none of theirs get as far as the allocation."""
    requests = [(n, 1 + n % 2, 1 + n % 3) for n in range(60)]
    stock_map = {1: 30, 2: 9}
    products = table(spark, "shop_products", [(k, "P", D("1.00"), v) for k, v in stock_map.items()])
    counts = spark.createDataFrame([(1, 45), (2, 30), (9, 80), (None, 70)], "product_id long, n long")
    asked = spark.createDataFrame(requests, "seq long, product_id long, quantity int")
    assert rows(allocation.allocate(asked, products, fold_rows=10, counts=counts)) == rows(sequential_allocation(stock_map, requests))
    assert allocation.allocate(asked.limit(0), products, fold_rows=10, counts=counts).isEmpty()


def test_next_tables_read_the_added_items_and_not_every_request(spark, work_dir):
    asked = [(1, 1, 1, 1), (2, 1, 1, 1_000_000), (3, 99, 1, 1), (4, 1, None, 1)]
    result = shop.add_order_items(shop_tables(spark), spark.createDataFrame(asked, "seq long, order_id long, product_id long, quantity int"), work_dir)
    for name in ("order_items", "shop_products", "shop_orders"):
        assert {path.split("/")[-2] for path in result[name].inputFiles()} == {"added"}


def test_add_order_items_order_flow(spark, work_dir):
    """Customer 5 and product 6 (price 100.00, stock 10) join the seed; an order for 6 units is added."""
    t = shop_tables(spark)
    t["shop_customers"] = t["shop_customers"].unionByName(
        table(spark, "shop_customers", [(5, "Customer 5", "c5@x", D("1000.00"))]))
    t["shop_products"] = t["shop_products"].unionByName(table(spark, "shop_products", [(6, "Widget", D("100.00"), 10)]))
    created = shop.create_orders(t["shop_orders"], t["shop_customers"],
                                 spark.createDataFrame([(1, 5)], "seq long, customer_id long"), NOW)
    t["shop_orders"] = created["next_orders"]
    requests = spark.createDataFrame([(1, 4, 6, 6), (2, 4, 6, 6)], "seq long, order_id long, product_id long, quantity int")
    result = shop.add_order_items(t, requests, work_dir)
    assert rows(result["outcomes"]) == [(1, "added", 6, "100.00"), (2, "insufficient_stock", None, None)]
    assert {r.order_id: r.total_amount for r in result["shop_orders"].collect()}[4] == D("600.00")
    assert {r.product_id: r.stock_quantity for r in result["shop_products"].collect()}[6] == 4
    new_items = result["order_items"].where("order_id = 4").collect()
    assert [(r.quantity, r.price) for r in new_items] == [(6, D("100.00"))]
    untouched = {r.order_id: r.total_amount for r in result["shop_orders"].collect()}
    assert untouched[3] == D("99.00")
    shop.write_snapshot(result, ["order_items", "shop_products", "shop_orders"], f"{work_dir}/next")
    assert set(shop.read_snapshot(spark, f"{work_dir}/next")) == {"order_items", "shop_products", "shop_orders"}


def test_outcomes_of_added_items_join_no_tables(spark, work_dir, capsys):
    asked = [(1, 1, 1, 1), (2, 1, 1, 1_000_000), (3, 99, 1, 1), (4, 1, 99, 1)]
    result = shop.add_order_items(shop_tables(spark), spark.createDataFrame(asked, "seq long, order_id long, product_id long, quantity int"), work_dir)
    assert [r.outcome for r in result["outcomes"].orderBy("seq").collect()] == ["added", "insufficient_stock", "unknown_order", "unknown_product"]
    assert [tuple(r)[:5] for r in result["refused"].orderBy("seq").collect()] == [
        (2, "insufficient_stock", 1, 1, 1_000_000), (3, "unknown_order", 99, 1, 1), (4, "unknown_product", 1, 99, 1)
    ]
    capsys.readouterr()
    for name in ("outcomes", "refused"):
        result[name].explain()
    assert "Join" not in capsys.readouterr().out


def test_add_order_items_refusals_written_with_messages(spark, work_dir):
    t = shop_tables(spark)
    requests = spark.createDataFrame(
        [(1, 1, 1, 9), (2, 99, 1, 1), (3, 1, 42, 1), (4, 1, 2, 0), (5, 1, 2, None), (6, 1, 3, 5)],
        "seq long, order_id long, product_id long, quantity int",
    )
    outcomes = shop.write_add_order_items(shop.add_order_items(t, requests, f"{work_dir}/a"), f"{work_dir}/a")
    assert rows(outcomes.select("seq", "outcome")) == [
        (1, "insufficient_stock"), (2, "unknown_order"), (3, "unknown_product"), (4, "non_positive_quantity"),
        (5, "null_quantity"), (6, "added")]
    messages = {r.seq: r.message for r in spark.read.parquet(f"{work_dir}/a/rejected").collect()}
    assert messages == {1: "not enough stock for product 1", 2: "order 99 does not exist",
                        3: "product 42 does not exist", 4: "quantity for product 2 must be greater than zero",
                        5: "quantity for product 2 is missing"}
    assert set(shop.read_snapshot(spark, f"{work_dir}/a/next")) == {"order_items", "shop_products", "shop_orders"}


def test_strict_run_publishes_nothing_on_refusal(spark, work_dir):
    t = shop_tables(spark)
    requests = spark.createDataFrame([(1, 1, 1, 1), (2, 99, 1, 1)], "seq long, order_id long, product_id long, quantity int")
    result = shop.add_order_items(t, requests, f"{work_dir}/s")
    with pytest.raises(shop.RefusedCalls):
        shop.write_add_order_items(result, f"{work_dir}/s", strict=True)
    assert not os.path.exists(f"{work_dir}/s/next/manifest")
    created = shop.create_orders(t["shop_orders"], t["shop_customers"],
                                 spark.createDataFrame([(1, 1), (2, 99)], "seq long, customer_id long"), NOW)
    with pytest.raises(shop.RefusedCalls):
        shop.write_create_orders(created, f"{work_dir}/c", strict=True)
    assert not os.path.exists(f"{work_dir}/c/shop_orders")
    shop.write_create_orders(created, f"{work_dir}/c2")
    refused = spark.read.parquet(f"{work_dir}/c2/rejected").collect()
    assert [(r.seq, r.message) for r in refused] == [(2, "customer 99 does not exist")]


def test_item_changes_recompute_touched_orders(spark):
    t = shop_tables(spark)
    changes = spark.createDataFrame([
        (1, "DELETE", 3, None, None, None, None),           # the last item of order 2
        (2, "UPDATE", 1, 3, 1, 2, D("10.00")),              # moved from order 1 to order 3
        (3, "INSERT", 9, 77, 1, 1, D("10.00")),             # names no existing order
    ], "seq long, op string, order_item_id long, order_id long, product_id long, quantity int, price decimal(10,2)")
    result = shop.apply_item_changes(t["order_items"], t["shop_orders"], changes)
    assert rows(result["shop_orders"].select("order_id", "total_amount")) == [(1, "20.00"), (2, "0.00"), (3, "20.00")]


def test_delete_customers_restricted(spark):
    t = shop_tables(spark)
    result = shop.delete_customers(t, t["shop_customers"].select("customer_id"))
    assert rows(result["outcomes"]) == [(1, "has_orders"), (2, "has_orders"), (3, "has_orders"), (4, "deleted")]
    assert result["shop_customers"].count() == 3


def test_validate_shop_tables(spark):
    t = shop_tables(spark)
    t["shop_customers"] = t["shop_customers"].unionByName(table(spark, "shop_customers", [
        (6, None, "c1@x", None), (7, "x" * 101 + " ", "C1@X", D("-1.00")), (7, "dup", None, None)]))
    got = rows(shop.validate_shop_tables(t))
    assert ("shop_customers", 6, "unique:email") in got and ("shop_customers", 7, "key") in got
    assert ("shop_customers", 7, "length:full_name") in got and ("order_items", 2, "key") in got
    assert ("order_items", 5, "reference:order_id") in got and ("shop_customers", 7, "unique:email") not in got
    assert got == duck(reference_sql("shop_violations"), t)


def test_allocation_on_full_tables_matches_loop(spark, data_dir):
    """Every distinct order item of the sf0.1 tables as a request (seq = item key), against a plain loop.

    Hot products here have tens of thousands of requests; all of one product's requests must be decided in
    one ordered pass however adaptive execution re-plans the joins before the fold.
    """
    from pyspark.sql import functions as F

    from tablekeeper.sources import tables as S

    root = os.path.join(data_dir, "sf0.1")
    products = S.load(spark, root, "shop_products")
    requests = (
        S.load(spark, root, "order_items").dropDuplicates(["order_item_id"])
        .where(F.col("quantity") > 0)
        .join(products.select("product_id"), "product_id", "left_semi")
        .select(F.col("order_item_id").alias("seq"), "product_id", "quantity")
    )
    decided = allocation.allocate(requests, products)
    stock = {r.product_id: r.stock_quantity for r in products.collect()}
    asked = [(r.seq, r.product_id, r.quantity) for r in requests.collect()]
    expected = {seq: (ok, left) for seq, _, _, ok, left in sequential_allocation(stock, asked)}
    got = {r.seq: (r.granted, r.stock_after) for r in decided.collect()}
    assert got == expected


def test_written_item_changes_equal_the_lazy_result(spark, work_dir):
    t = shop_tables(spark)
    changes = spark.createDataFrame([
        (1, "DELETE", 3, None, None, None, None),
        (2, "UPDATE", 1, 3, 1, 2, D("10.00")),
        (3, "INSERT", 9, 77, 1, 1, D("10.00")),
    ], "seq long, op string, order_item_id long, order_id long, product_id long, quantity int, price decimal(10,2)")
    lazy = shop.apply_item_changes(t["order_items"], t["shop_orders"], changes)
    written = shop.write_item_changes(t["order_items"], t["shop_orders"], changes, f"{work_dir}/changes")
    assert rows(written["shop_orders"]) == rows(lazy["shop_orders"])
    assert rows(written["order_items"]) == rows(lazy["order_items"])


def test_order_total_takes_its_argument_by_name(spark):
    shop.register_order_total(spark, table(spark, "order_items", [(1, 1, 1, 2, D("10.00"))]))
    assert spark.sql("SELECT order_total(order_id => 1), order_total(order_id => 2)").first()[:] == (D("20.00"), D("0.00"))


def test_length_drops_only_trailing_spaces(spark):
    assert spark.createDataFrame([("abc \n",), ("abc  ",)], "t string").select(text.trimmed_length("t")).collect() == [(5,), (3,)]


def test_products_named_by_items_stay(spark):
    t = shop_tables(spark)
    outcomes, products = shop.delete_products(t["shop_products"], t["order_items"], t["shop_products"])
    assert rows(outcomes) == [(1, "has_items"), (2, "has_items"), (3, "has_items"), (4, "deleted"), (5, "deleted")]
    assert [r[0] for r in rows(products)] == [1, 2, 3]


def test_missing_log_entries_continue_the_log(spark):
    orders = shop_tables(spark)["shop_orders"]
    log = table(spark, "order_log", [(4, 2, 2, "create", NOW), (9, 1, 1, "CREATE", None), (7, None, None, "create", NOW)])
    added = shop.missing_log_entries(orders, log, NOW)
    assert rows(added) == [(10, 1, 1, "create", NOW), (11, 3, 3, "create", NOW)]
    assert shop.missing_log_entries(orders, log.unionByName(added), NOW).count() == 0
    assert [r[0] for r in rows(shop.missing_log_entries(orders, log.limit(0), NOW))] == [1, 2, 3]


def test_new_orders_continue_the_stored_log(spark):
    t = shop_tables(spark)
    log = table(spark, "order_log", [(41, 1, 1, "create", None)])
    asked = spark.createDataFrame([(1, 1)], "seq long, customer_id long")
    made = shop.create_orders(t["shop_orders"], t["shop_customers"], asked, NOW, log=log)
    assert [r.log_id for r in made["log_entries"].collect()] == [42]
