"""Which products are bought together: the pairs that several orders hold, for a shop's recommendations.

Pairs are written out per order only where an order is small. An order of many products, such as a bulk purchase, has
far more pairs than any other order shares, so there only two kinds are counted: pairs of products that enough large
orders hold, and pairs that small orders hold as well. All others are in too few orders to be returned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeeper import runtime
from tablekeeper.operators.hot_keys import join_hot
from tablekeeper.sources import tables as S

#: An order of more products than this is a large one.
SMALL_ORDER = 200

#: Rows that a task pairs or adds up, about; its memory follows from them.
TASK_ROWS = 1_000_000

#: So many pairs, of two keys each, are sent to every task rather than dealt.
FEW_PAIRS = 100_000

PAIR = ["product_a", "product_b"]


def _tasks_for(rows: DataFrame) -> int:
    """How many tasks to deal the written table ``rows`` to, so that they don't grow with it."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / TASK_ROWS))


def _pairs_in_small_orders(held: DataFrame) -> DataFrame:
    """(product_a, product_b, n): the number of orders in ``held`` with both; a task pairs whole orders, dealt once for both sides."""
    # A task sorts its products once for each side.
    tasks = max(2 * _tasks_for(held), int(held.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = held.repartition(tasks, "order_id")
    some, every = (dealt.select("order_id", F.col("product_id").alias(product)) for product in PAIR)
    return some.join(every, "order_id").where("product_a < product_b").groupBy(*PAIR).agg(F.count("*").alias("n"))


def _pairs_in_orders(held: DataFrame, most: int) -> DataFrame:
    """(product_a, product_b, n): the number of orders in ``held`` with both; a task pairs ``most`` products at a time."""
    tasks = _tasks_for(held)
    parts = held.groupBy("order_id").agg(F.ceil(F.count("*") / most).alias("parts"))
    held = join_hot(held, parts, "order_id")
    some = held.select("order_id", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "parts").alias("part"))
    every = held.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    some, every = (side.repartition(tasks, "order_id", "part") for side in (some, every))
    return some.join(every, ["order_id", "part"]).where("product_a < product_b").groupBy(*PAIR).agg(F.count("*").alias("n"))


def products_bought_together(items: DataFrame, out_dir: str, min_orders: int = 2, small_order: int = SMALL_ORDER) -> DataFrame:
    """Per two products that at least ``min_orders`` orders hold together: product_a < product_b, orders_together,
    orders_a and orders_b.

    Rows with a NULL order or product are ignored, and repeats count once. ``small_order`` changes how orders are
    counted, never the result. Intermediate tables are written below ``out_dir``.
    """
    held = items.select("order_id", "product_id").dropna().distinct()
    held = runtime.materialize(held, f"{out_dir}/held")
    orders_of = runtime.materialize(held.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders), f"{out_dir}/orders_of")
    # Written first, a short list of large orders is known to be short, so products needn't move to be marked.
    sizes = runtime.materialize(held.groupBy("order_id").agg(F.count("*").alias("n")).where(F.col("n") > small_order), f"{out_dir}/sizes")
    # A product in too few orders is in no pair.
    held = join_hot(held, orders_of.select("product_id"), "product_id", counts=orders_of)
    marked = join_hot(held, sizes.select("order_id", F.lit(True).alias("large")), "order_id", "left", counts=sizes)
    held = runtime.materialize(marked.select("order_id", "product_id", F.col("large").isNotNull().alias("large")), f"{out_dir}/sized")

    large = held.where("large").drop("large")
    in_small = runtime.materialize(_pairs_in_small_orders(held.where("NOT large").drop("large")), f"{out_dir}/in_small")
    common = large.groupBy("product_id").agg(F.count("*").alias("n"), F.lit(True).alias("common")).where(F.col("n") >= min_orders)
    large = runtime.materialize(
        join_hot(large, common.drop("n"), "product_id", "left", counts=common.drop("common")).select("order_id", "product_id", F.col("common").isNotNull().alias("common")),
        f"{out_dir}/large",
    )
    in_large = _pairs_in_orders(large.where("common").drop("common"), small_order)
    # A product that is not common is in fewer than min_orders large orders, so each of its pairs is looked up in those few.
    rare = large.where("NOT common").select(F.col("product_id").alias("rare"), "order_id")
    asked = in_small.select(F.col("product_a").alias("rare"), F.col("product_b").alias("product_id"))
    asked = asked.unionByName(in_small.select(F.col("product_b").alias("rare"), F.col("product_a").alias("product_id")))
    looked_up = (
        asked.join(rare, "rare").join(large.drop("common"), ["order_id", "product_id"])
        .select("order_id", F.least("rare", "product_id").alias("product_a"), F.greatest("rare", "product_id").alias("product_b"))
        .distinct().groupBy(*PAIR).agg(F.count("*").alias("n"))
    )
    also = runtime.materialize(in_large.unionByName(looked_up), f"{out_dir}/also_in_large")
    # A pair in too few small orders can only be in enough orders if large ones hold it as well.
    enough = F.col("n") >= min_orders
    undecided = in_small.where(~enough)
    if also.count() <= FEW_PAIRS:
        undecided = undecided.join(F.broadcast(also.select(*PAIR)), PAIR, "left_semi")
    # Each part has a pair once, so adding up before the pairs are dealt would only take memory.
    counted = in_small.where(enough).unionByName(undecided).unionByName(also).repartition(_tasks_for(in_small), *PAIR).groupBy(*PAIR).agg(F.sum("n").alias("orders_together"))
    found = counted.where(F.col("orders_together") >= min_orders)
    for one, product in (("orders_a", "product_a"), ("orders_b", "product_b")):
        found = found.join(orders_of.select(F.col("product_id").alias(product), F.col("n").alias(one)), product)
    return found.select(*PAIR, "orders_together", "orders_a", "orders_b")


def run_products_bought_together(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    """Count the pairs of products that the stored order items hold together."""
    return products_bought_together(S.load(spark, root, "order_items"), runtime.new_work_dir(spark, "bought_together"), min_orders)
