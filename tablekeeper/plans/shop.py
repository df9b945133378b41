"""Shop jobs: order totals, creating orders, adding items, keeping totals current, the audit log.

The source runs these as procedures and row triggers, one call per row. Here each job takes a table of calls
(a ``seq`` column gives the call order) and returns what running them in order would produce, with refused
calls as rows that carry a reason instead of exceptions.

Items are de-duplicated by ``order_item_id`` (repeated loads of one item are identical) with one aggregate
on a uniform key, and order totals are partially aggregated per order before their shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekeeper import runtime
from tablekeeper.functions.text import refusal_message
from tablekeeper.operators import allocation, keys, mutations
from tablekeeper.operators import constraints as C
from tablekeeper.operators.hot_keys import join_hot
from tablekeeper.sources import specs
from tablekeeper.sources import tables as S

MONEY = T.DecimalType(10, 2)

GUARD_REASONS = ("unknown_order", "unknown_product", "non_positive_quantity", "null_quantity")


class RefusedCalls(RuntimeError):
    """Raised by a strict run when any call is refused; no next table has been published."""


def _refuse_strictly(refused: DataFrame, what: str) -> None:
    if not refused.isEmpty():
        raise RefusedCalls(f"{what}: some calls were refused; see the outcomes for their reasons")


def as_money(c: Column) -> Column:
    """Exact decimal(10,2), or NULL when the value is outside its range."""
    return c.try_cast(MONEY)


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per order_item_id (repeated identical loads collapse)."""
    return items.dropDuplicates(["order_item_id"])


def item_sums(items: DataFrame) -> DataFrame:
    """(order_id, _sum): unrounded sum of quantity x price over distinct items, per non-NULL order.

    Repeats of an item name the same order, so items that are already dealt by order don't move again.
    """
    return (
        items.where(F.col("order_id").isNotNull())
        .dropDuplicates(["order_id", "order_item_id"])
        .groupBy("order_id")
        .agg(F.sum(F.col("quantity") * F.col("price")).alias("_sum"))
    )


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per distinct order: the sum of quantity x price over its items, 0.00 without items."""
    ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return ids.join(item_sums(items), "order_id", "left").select(
        "order_id", as_money(F.coalesce("_sum", F.lit(0))).alias("order_total")
    )


def run_order_totals(spark: SparkSession, root: str) -> DataFrame:
    return order_totals(S.load(spark, root, "shop_orders"), S.load(spark, root, "order_items"))


def stale_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total is NULL or differs from the total recomputed from their items."""
    computed = order_totals(orders, items).withColumnRenamed("order_total", "computed_total")
    stored = orders.select("order_id", F.col("total_amount").alias("stored_total"))
    return (
        stored.join(computed, "order_id")
        .where(F.col("stored_total").isNull() | ~F.col("stored_total").eqNullSafe(F.col("computed_total")))
        .select("order_id", "stored_total", "computed_total")
    )


def run_stale_order_totals(spark: SparkSession, root: str) -> DataFrame:
    return stale_order_totals(S.load(spark, root, "shop_orders"), S.load(spark, root, "order_items"))


ORDER_TOTAL_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION order_total(order_id BIGINT)
RETURNS DECIMAL(10,2)
RETURN CASE WHEN order_total.order_id IS NULL THEN NULL ELSE (
  SELECT try_cast(coalesce(sum(i.quantity * i.price), 0) AS DECIMAL(10,2))
  FROM {items_view} i
  WHERE i.order_id = order_total.order_id
) END
"""


def register_order_total(spark: SparkSession, items: DataFrame, items_view: str = "order_items_current") -> None:
    """Register the SQL function ``order_total(order_id)`` over the current (distinct) order items.

    The view is registered again for each new items snapshot. Catalyst decorrelates the subquery into one
    aggregate and a join, so a query calling the function for many orders does not rescan per row.
    """
    distinct_items(items).createOrReplaceTempView(items_view)
    spark.sql(ORDER_TOTAL_SQL.format(items_view=items_view))


def run_order_total_function(spark: SparkSession, root: str) -> DataFrame:
    register_order_total(spark, S.load(spark, root, "order_items"))
    S.load(spark, root, "shop_orders").createOrReplaceTempView("shop_orders_current")
    return spark.sql("SELECT order_id, order_total(order_id) AS order_total FROM shop_orders_current")


def order_readback(orders: DataFrame, items: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Requested orders present in ``orders`` with their distinct items (NULL item columns when none)."""
    wanted = order_ids.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    heads = orders.join(wanted, "order_id", "left_semi")
    lines = distinct_items(items).select("order_id", "order_item_id", "product_id", "quantity", "price")
    return heads.join(lines, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "total_amount", "order_item_id", "product_id", "quantity", "price"
    )


# ---------------------------------------------------------------------------------------------------------
# Audit log and order creation


def audit_orders(new_orders: DataFrame, as_of: dt.datetime, start_log_id: int = 0) -> DataFrame:
    """One 'create' entry per distinct inserted order, log ids continuing after ``start_log_id``."""
    once = new_orders.select("order_id", "customer_id").dropDuplicates(["order_id"])
    numbered = keys.with_serial(once, "order_id", "log_id", start=start_log_id)
    return numbered.select(
        "log_id",
        "order_id",
        "customer_id",
        F.lit("create").alias("action"),
        F.lit(as_of).cast(T.TimestampNTZType()).alias("log_date"),
    )


def run_order_audit_log(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    as_of = as_of or dt.datetime(2026, 6, 30, 12, 0, 0)
    log = audit_orders(S.load(spark, root, "shop_orders"), as_of)
    out = runtime.new_work_dir(spark, "order_audit_log")
    runtime.write_table(log, f"{out}/order_log", mode="append")
    return spark.read.parquet(f"{out}/order_log")


def missing_log_entries(orders: DataFrame, log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """'create' entries for the orders that ``log`` has none for, numbered on from its largest log id."""
    logged = log.where(F.col("action") == "create").select("order_id")
    return audit_orders(orders.join(logged, "order_id", "left_anti"), as_of, keys.max_key(log, "log_id"))


def run_complete_order_log(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Write the order log with the entries it missed, and return those."""
    log = S.load(spark, root, "order_log")
    found = missing_log_entries(S.load(spark, root, "shop_orders"), log, as_of or dt.datetime(2027, 1, 1))
    out = runtime.new_work_dir(spark, "complete_order_log")
    added = runtime.materialize(found, f"{out}/added")
    runtime.write_table(log.unionByName(added), f"{out}/order_log")
    return added


def create_orders(
    orders: DataFrame,
    customers: DataFrame,
    requests: DataFrame,
    as_of: dt.datetime,
    start_log_id: int | None = None,
    start_order_id: int | None = None,
    log: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Open one order per request (seq, customer_id) from a known customer, as calls in seq order would.

    New keys continue densely after the largest existing order_id, in seq order; each new order is dated
    ``as_of`` with total 0.00 and gets one 'create' log entry. Unknown or NULL customers are refused as
    'unknown_customer'. Log ids continue after ``start_log_id``, or else after the largest in the stored ``log``.
    Returns outcomes, new_orders, next_orders and log_entries.
    """
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    flagged = join_hot(requests.select("seq", "customer_id"), known.withColumn("_known", F.lit(True)), "customer_id", "left")
    accepted = flagged.where(F.col("_known").isNotNull()).select("seq", "customer_id")
    start = start_order_id if start_order_id is not None else keys.max_key(orders, "order_id")
    numbered = keys.with_serial(accepted, "seq", "new_order_id", start=start)
    outcomes = flagged.join(numbered.select("seq", "new_order_id"), "seq", "left").select(
        "seq",
        "customer_id",
        F.when(F.col("_known").isNotNull(), F.lit("created")).otherwise(F.lit("unknown_customer")).alias("outcome"),
        "new_order_id",
    )
    new_orders = mutations.with_defaults(
        numbered.select(F.col("new_order_id").alias("order_id"), "customer_id"), "shop_orders", as_of
    )
    log_start = start_log_id if start_log_id is not None else 0 if log is None else keys.max_key(log, "log_id")
    return {
        "outcomes": outcomes,
        "new_orders": new_orders,
        "next_orders": orders.unionByName(new_orders),
        "log_entries": audit_orders(new_orders, as_of, log_start),
    }


def write_create_orders(result: dict[str, DataFrame], out_dir: str, strict: bool = False) -> DataFrame:
    """Write outcomes first (keys fixed once), then the next orders table, the log and the refusals.

    Refused calls are written with a message naming the customer. With ``strict``, any refusal raises
    ``RefusedCalls`` before the next orders table or the log is written.
    """
    spark = result["outcomes"].sparkSession
    outcomes = runtime.materialize(result["outcomes"], f"{out_dir}/outcomes")
    refused = outcomes.where(F.col("outcome") != "created")
    if strict:
        _refuse_strictly(refused, "create_orders")
    runtime.write_table(result["next_orders"], f"{out_dir}/shop_orders")
    runtime.write_table(result["log_entries"], f"{out_dir}/order_log", mode="append")
    runtime.write_table(
        refused.withColumn("message", refusal_message("outcome", "customer_id")), f"{out_dir}/rejected"
    )
    return spark.read.schema(outcomes.schema).parquet(f"{out_dir}/outcomes")


# ---------------------------------------------------------------------------------------------------------
# Adding items to orders


def requests_per_product(requests: DataFrame) -> DataFrame:
    """(product_id, n): how many requests name each product."""
    return requests.groupBy("product_id").agg(F.count("*").alias("n"))


def validate_order_items(orders: DataFrame, products: DataFrame, requests: DataFrame, asked_for: DataFrame | None = None) -> DataFrame:
    """Apply the add-to-order guards in order; ``reason`` is the first that applies, else NULL.

    ``asked_for`` has the ``requests_per_product``, where they are known already.
    """
    order_keys = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    product_keys = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    asked = requests.select("seq", "order_id", "product_id", "quantity").join(
        order_keys.withColumn("_order", F.lit(True)), "order_id", "left"
    )
    # One product may be what most requests are for.
    joined = join_hot(asked, product_keys.withColumn("_product", F.lit(True)), "product_id", "left", counts=requests_per_product(requests) if asked_for is None else asked_for)
    reason = mutations.first_reason(
        [
            ("unknown_order", F.col("_order").isNull()),
            ("unknown_product", F.col("_product").isNull()),
            ("non_positive_quantity", F.col("quantity") <= 0),
            ("null_quantity", F.col("quantity").isNull()),
        ]
    )
    return joined.select(
        "seq", "order_id", "product_id", "quantity", reason.alias("reason")
    ).withColumn("accepted", F.col("reason").isNull())


def fill_requests(
    checked: DataFrame, products: DataFrame, last_item: int, work_dir: str, asked_for: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Allocate stock to the accepted rows of ``checked`` (a written guard result) and number the items they become.

    Their keys follow ``last_item``, the largest key of an item so far. ``asked_for`` has the ``requests_per_product``, refused
    ones included, where they are known already.

    Returns (decisions, added items with their ``seq`` and current price, outcomes (seq, outcome, new_item_id, price),
    refused requests with a message naming the order or product). Decisions and added items are written once.
    A request is refused by a guard, refused for want of stock, or added; each kind is read from its own table, without joins.
    """
    decisions = runtime.materialize(
        allocation.allocate(checked.where("accepted"), products, keep=("order_id",), counts=asked_for), f"{work_dir}/decisions"
    )
    # Number the granted requests on the written decisions (a cheap scan), then attach the price.
    granted = keys.with_serial(
        decisions.where("granted").select("seq", "order_id", "product_id", "quantity", "granted"),
        "seq",
        "new_item_id",
        start=last_item,
    )
    added = runtime.materialize(granted.join(products.select("product_id", "price"), "product_id"), f"{work_dir}/added")
    request = ("order_id", "product_id", "quantity")
    refused = checked.where(F.col("reason").isNotNull()).select("seq", F.col("reason").alias("outcome"), *request).unionByName(
        decisions.where("NOT granted").select("seq", F.lit("insufficient_stock").alias("outcome"), *request)
    )
    named = F.when(F.col("outcome") == "unknown_order", F.col("order_id")).otherwise(F.col("product_id"))
    refused = refused.withColumn("message", refusal_message("outcome", named))
    return decisions, added, outcomes_of(added, refused), refused


def outcomes_of(added: DataFrame, refused: DataFrame) -> DataFrame:
    """(seq, outcome, new_item_id, price) of every request, given the added items and the refused requests."""
    return added.select("seq", F.lit("added").alias("outcome"), "new_item_id", "price").unionByName(
        refused.select("seq", "outcome"), allowMissingColumns=True
    )


def items_of(added: DataFrame) -> DataFrame:
    """The rows that added items make in the order items table."""
    return added.select(F.col("new_item_id").alias("order_item_id"), "order_id", "product_id", "quantity", "price")


def add_order_items(
    shop: dict[str, DataFrame], requests: DataFrame, work_dir: str, last_item: int | None = None
) -> dict[str, DataFrame]:
    """Validate, allocate stock, insert granted items at the current price, reduce stock, refresh totals.

    ``last_item`` is the largest key of an item so far, where that is known already. The guard and allocation decisions are written once under ``work_dir``; every output derives from them.
    Returns outcomes (seq, outcome, new_item_id, price), the added items, the refused requests with a message naming the order
    or product, and the next order_items, shop_products and shop_orders tables.
    """
    items, products, orders = shop["order_items"], shop["shop_products"], shop["shop_orders"]
    asked_for = runtime.materialize(requests_per_product(requests), f"{work_dir}/asked_for")
    checked = runtime.materialize(validate_order_items(orders, products, requests, asked_for), f"{work_dir}/guards")
    last_item = keys.max_key(items, "order_item_id") if last_item is None else last_item
    decisions, added, outcomes, refused = fill_requests(checked, products, last_item, work_dir, asked_for)
    next_items = items.unionByName(items_of(added))
    touched = added.select("order_id").distinct()
    next_orders = refresh_totals(orders, next_items, touched)
    return {
        "outcomes": outcomes,
        "added": added,
        "refused": refused,
        "order_items": next_items,
        "shop_products": allocation.reduce_stock(products, added),
        "shop_orders": next_orders,
        "decisions": decisions,
    }


def refresh_totals(orders: DataFrame, items: DataFrame, touched: DataFrame) -> DataFrame:
    """Orders with ``total_amount`` recomputed for the touched ones; others keep their stored total."""
    touched = touched.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    touched_items = items.join(touched, "order_id", "left_semi")
    fresh = touched.join(item_sums(touched_items), "order_id", "left").select(
        "order_id", as_money(F.coalesce("_sum", F.lit(0))).alias("_fresh"), F.lit(True).alias("_touched")
    )
    return (
        orders.join(fresh, "order_id", "left")
        .withColumn(
            "total_amount",
            F.when(F.col("_touched").isNotNull(), F.col("_fresh")).otherwise(F.col("total_amount")),
        )
        .select(*orders.columns)
    )


def totals_with_added(orders: DataFrame, sums: DataFrame, added: DataFrame) -> DataFrame:
    """Orders with ``total_amount`` recomputed for those that ``added`` items name; others keep their stored total.

    ``sums`` has the ``item_sums`` of all items but the added ones, so those items need not be read again.
    """
    fresh = added.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("_added"), F.lit(True).alias("_touched"))
    total = as_money(F.coalesce("_sum", F.lit(0)) + F.coalesce("_added", F.lit(0)))
    return (
        orders.join(fresh, "order_id", "left")
        .join(sums, "order_id", "left")
        .withColumn("total_amount", F.when(F.col("_touched"), total).otherwise(F.col("total_amount")))
        .select(*orders.columns)
    )


def write_snapshot(result: dict[str, DataFrame], names: list[str], out_dir: str) -> dict[str, str]:
    """Write several next tables as one snapshot: each to a staging folder, then a manifest naming them.

    Readers take a snapshot only through its manifest, so they see all tables of a run or none.
    """
    spark = result[names[0]].sparkSession
    paths = {}
    for name in names:
        path = f"{out_dir}/tables/{name}"
        runtime.write_table(result[name], path)
        paths[name] = path
    manifest = spark.createDataFrame([(n, p) for n, p in paths.items()], "table_name string, path string")
    runtime.write_table(manifest.coalesce(1), f"{out_dir}/manifest")
    return paths


def read_snapshot(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Tables of a snapshot written by ``write_snapshot`` (fails if its manifest is missing)."""
    rows = spark.read.parquet(f"{out_dir}/manifest").collect()
    return {r["table_name"]: spark.read.parquet(r["path"]) for r in rows}


def write_add_order_items(result: dict[str, DataFrame], work_dir: str, strict: bool = False) -> DataFrame:
    """Write the refused requests, all outcomes, then the next items, products and orders as one snapshot.

    With ``strict``, any refusal raises ``RefusedCalls`` before the snapshot is written.
    """
    spark = result["outcomes"].sparkSession
    refused = runtime.materialize(result["refused"], f"{work_dir}/rejected")
    outcomes = runtime.materialize(outcomes_of(result["added"], refused), f"{work_dir}/outcomes")
    if strict:
        _refuse_strictly(refused, "add_order_items")
    write_snapshot(result, ["order_items", "shop_products", "shop_orders"], f"{work_dir}/next")
    return spark.read.schema(outcomes.schema).parquet(f"{work_dir}/outcomes")


# ---------------------------------------------------------------------------------------------------------
# Item changes and order totals (the trigger that keeps totals current)

CHANGE_COLUMNS = ("seq", "op", "order_item_id", "order_id", "product_id", "quantity", "price")


def apply_item_changes(items: DataFrame, orders: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Apply INSERT / UPDATE / DELETE changes of order items and recompute touched order totals.

    ``changes`` has ``CHANGE_COLUMNS``: the new row's values for INSERT and UPDATE, only the key for DELETE.
    The latest change per item (highest seq) decides its final row. An order is touched when the row before
    or after any change names it, so moving an item refreshes both orders. Untouched orders keep their
    stored total; deleting items never restores stock.
    """
    current = distinct_items(items)
    latest = changes.groupBy("order_item_id").agg(
        F.max_by(F.struct(*[c for c in CHANGE_COLUMNS if c != "order_item_id"]), "seq").alias("_c")
    ).select("order_item_id", "_c.*")
    kept = current.join(latest.select("order_item_id"), "order_item_id", "left_anti")
    rewritten = latest.where(F.col("op") != "DELETE").select(
        "order_item_id", "order_id", "product_id", "quantity", F.col("price").cast(MONEY).alias("price")
    )
    next_items = kept.unionByName(rewritten)
    # ``latest`` already holds each changed item key once.
    before = current.join(latest.select("order_item_id"), "order_item_id", "left_semi").select("order_id")
    after = changes.where(F.col("op") != "DELETE").select("order_id")
    touched = before.unionByName(after).where(F.col("order_id").isNotNull()).distinct()
    return {
        "order_items": next_items,
        "shop_orders": refresh_totals(orders, next_items, touched),
        "touched": touched,
    }


def write_item_changes(
    items: DataFrame, orders: DataFrame, changes: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    """Apply item changes and write the next items and orders tables under ``out_dir``.

    The next items and the touched order keys are written first; the new totals are then computed from
    those written tables, so the change plan runs once rather than once per output.
    """
    result = apply_item_changes(items, orders, changes)
    next_items = runtime.materialize(result["order_items"], f"{out_dir}/order_items")
    touched = runtime.materialize(result["touched"], f"{out_dir}/touched")
    runtime.write_table(refresh_totals(orders, next_items, touched), f"{out_dir}/shop_orders")
    next_orders = next_items.sparkSession.read.schema(orders.schema).parquet(f"{out_dir}/shop_orders")
    return {"order_items": next_items, "shop_orders": next_orders}


# ---------------------------------------------------------------------------------------------------------
# Deletes and validation


def delete_customers(shop: dict[str, DataFrame], customer_ids: DataFrame) -> dict[str, DataFrame]:
    """Delete customers; those with any order are refused ('has_orders'), since orders restrict deletes."""
    nxt, removed, refused = mutations.delete_related(
        {"shop_customers": shop["shop_customers"], "shop_orders": shop["shop_orders"]},
        "shop_customers",
        "customer_id",
        customer_ids,
    )
    requested = customer_ids.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    outcomes = requested.join(refused.select("customer_id", F.lit(True).alias("_refused")), "customer_id", "left")
    outcomes = outcomes.select(
        "customer_id",
        F.when(F.col("_refused").isNotNull(), F.lit("has_orders")).otherwise(F.lit("deleted")).alias("outcome"),
    )
    return {"outcomes": outcomes, "shop_customers": nxt["shop_customers"], "removed": removed}


def delete_products(products: DataFrame, items: DataFrame, product_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete products; those that any item names are refused ('has_items'), since items restrict deletes.

    Returns (outcomes (product_id, outcome), next products).
    """
    requested = product_ids.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    # One row per named product, so a product that very many items name is one row before it moves.
    named = items.groupBy("product_id").agg(F.lit("has_items").alias("_refused"))
    outcomes = requested.join(named, "product_id", "left").select(
        "product_id", F.coalesce("_refused", F.lit("deleted")).alias("outcome")
    )
    return outcomes, products.join(outcomes.where(F.col("outcome") == "deleted"), "product_id", "left_anti")


def run_delete_unsold_products(spark: SparkSession, root: str) -> DataFrame:
    """Ask to delete every product after a sale day; what the day's items name stays."""
    products = S.load(spark, root, "shop_products")
    outcomes, nxt = delete_products(products, S.load(spark, root, "rush_order_items"), products)
    out = runtime.new_work_dir(spark, "delete_products")
    runtime.write_table(nxt, f"{out}/shop_products")
    return runtime.materialize(outcomes, f"{out}/outcomes")


def validate_shop_tables(shop: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, rule) for every declared rule a row of the four shop tables breaks."""
    parts = [C.violations(shop, rules) for rules in specs.shop_rules()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", F.col("row_key").cast(T.LongType()).alias("row_key"), "rule")


def write_validated_tables(
    tables: dict[str, DataFrame], violations: DataFrame, key_of: dict[str, str], out_dir: str
) -> DataFrame:
    """Write the violations once, then each table once, split into clean and quarantined rows.

    Every row is joined to its rules (one array per offending key, NULL for a clean row) and written to
    ``<out_dir>/checked/<table>`` partitioned by ``quarantined``, so one scan of each table yields both
    the clean copy (``quarantined=false``) and the offending rows with their rules (``quarantined=true``).
    """
    spark = violations.sparkSession
    stored = runtime.materialize(violations, f"{out_dir}/violations")
    for name, key in key_of.items():
        rules = C.rules_per_key(stored.where(F.col("table_name") == name))
        tagged = C.tag_rules(tables[name], key, rules)
        runtime.write_table(tagged, f"{out_dir}/checked/{name}", partition_by=["quarantined"])
    return spark.read.schema(stored.schema).parquet(f"{out_dir}/violations")


def read_checked(spark: SparkSession, out_dir: str, name: str, quarantined: bool) -> DataFrame:
    """The clean rows (``quarantined=False``) or the offending rows with rules of a table written above."""
    rows = spark.read.parquet(f"{out_dir}/checked/{name}").where(F.col("quarantined") == F.lit(quarantined))
    return rows.drop("quarantined", "rules") if not quarantined else rows.drop("quarantined")


def run_validate_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    shop = S.shop(spark, root)
    keys_of = {r.table: r.key for r in specs.shop_rules()}
    return write_validated_tables(
        shop, validate_shop_tables(shop), keys_of, runtime.new_work_dir(spark, "validate_shop_tables")
    )
