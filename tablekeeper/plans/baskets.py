"""A sale day's baskets: open an order for each, fill it while stock lasts, and deliver all tables at once.

A basket is the set of item lines that name one existing order; whoever placed that order is its customer. Orders are
opened and logged first, then the lines of opened baskets take stock in order of their keys. The totals of the new
orders come from their own lines, so no stored order or item is read for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekeeper import runtime
from tablekeeper.functions.text import refusal_message
from tablekeeper.operators import allocation, keys
from tablekeeper.plans import shop as shp
from tablekeeper.sources import tables as S

DELIVERED = ["shop_orders", "order_items", "shop_products", "order_log"]


def place_baskets(shop: dict[str, DataFrame], lines: DataFrame, as_of: dt.datetime, work_dir: str) -> dict[str, DataFrame]:
    """Turn the baskets in ``lines`` (laid out like order items) into orders dated ``as_of``.

    ``shop`` has the four shop tables and order_log. Repeated lines count once; lines without an order are in no
    basket. A basket whose customer is unknown opens nothing and takes no stock. Returns ``baskets`` (one row each:
    basket_id, outcome, new_order_id, log_id, items_added, items_refused, total_amount), the refused baskets and lines
    with a message, and the next version of every table in ``DELIVERED``. An empty ``lines`` changes nothing.
    """
    orders, products = shop["shop_orders"], shop["shop_products"]
    lines = lines.where(F.col("order_id").isNotNull()).dropDuplicates(["order_item_id"])
    lines = runtime.materialize(lines.select("order_item_id", "order_id", "product_id", "quantity"), f"{work_dir}/lines")
    asked = lines.select(F.col("order_id").alias("seq")).distinct()
    customers = orders.select(F.col("order_id").alias("seq"), "customer_id")
    opened = shp.create_orders(orders, shop["shop_customers"], asked.join(customers, "seq", "left"), as_of, log=shop["order_log"])
    heads = runtime.materialize(opened["outcomes"], f"{work_dir}/baskets")
    created = heads.where(F.col("outcome") == "created").select(F.col("seq").alias("basket_id"), F.col("new_order_id").alias("order_id"), "customer_id")
    log_start = keys.max_key(shop["order_log"], "log_id")
    entries = runtime.materialize(shp.audit_orders(created, as_of, log_start), f"{work_dir}/entries")

    requests = lines.withColumnRenamed("order_id", "basket_id").join(created.select("basket_id", "order_id"), "basket_id").select(
        F.col("order_item_id").alias("seq"), "order_id", "product_id", "quantity"
    )
    checked = runtime.materialize(shp.validate_order_items(created, products, requests), f"{work_dir}/guards")
    decisions, added, outcomes, refused = shp.fill_requests(checked, products, keys.max_key(shop["order_items"], "order_item_id"), work_dir)

    filled = outcomes.join(checked.select("seq", "order_id", "quantity"), "seq").groupBy("order_id").agg(
        F.count_if(F.col("outcome") == "added").alias("items_added"),
        F.count_if(F.col("outcome") != "added").alias("items_refused"),
        shp.as_money(F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0))).alias("total_amount"),
    )
    filled = runtime.materialize(filled, f"{work_dir}/filled")
    new_orders = created.join(filled, "order_id").select(
        "order_id", "customer_id", F.lit(as_of).cast(T.TimestampNTZType()).alias("order_date"), "total_amount"
    )
    baskets = (
        heads.select(F.col("seq").alias("basket_id"), "outcome", F.col("new_order_id").alias("order_id"))
        .join(entries.select("order_id", "log_id"), "order_id", "left")
        .join(filled, "order_id", "left")
        .select("basket_id", "outcome", F.col("order_id").alias("new_order_id"), "log_id", "items_added", "items_refused", "total_amount")
    )
    unknown = heads.where(F.col("outcome") != "created").select(F.col("seq").alias("basket_id"), "customer_id", "outcome")
    return {
        "baskets": baskets,
        "refused_baskets": unknown.withColumn("message", refusal_message("outcome", "customer_id")),
        "refused_lines": refused,
        "shop_orders": orders.unionByName(new_orders),
        "order_items": shop["order_items"].unionByName(shp.items_of(added)),
        "shop_products": allocation.reduce_stock(products, decisions),
        "order_log": shop["order_log"].unionByName(entries),
    }


def write_baskets(result: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the baskets and what was refused, then the four tables as one snapshot that its last file makes valid."""
    baskets = runtime.materialize(result["baskets"], f"{out_dir}/outcomes")
    for name in ("refused_baskets", "refused_lines"):
        runtime.write_table(result[name], f"{out_dir}/{name}")
    shp.write_snapshot(result, DELIVERED, f"{out_dir}/next")
    return baskets


def run_place_baskets(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Place the orders of a sale day and return what became of each basket."""
    shop = S.load_many(spark, root, [*S.SHOP, "order_log"])
    out = runtime.new_work_dir(spark, "place_baskets")
    placed = place_baskets(shop, S.load(spark, root, "rush_order_items"), as_of or dt.datetime(2027, 1, 1), f"{out}/work")
    return write_baskets(placed, out)
