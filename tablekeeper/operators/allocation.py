"""Stock allocation: grant requests in call order while they fit the product's remaining stock.

A refused request uses no stock, so the decision is not a running sum: with 10 in stock, requests 6, 6, 3
give grant, refuse, grant. Each product's requests are therefore folded in ``seq`` order. They are shuffled once, sorted
behind a row with the product's stock, and streamed through the fold, which keeps one number.

A product with more than ``FOLD_ROWS`` requests would make one long task, so its requests are cut into ranges of ``seq``
that are folded side by side. That takes the stock with which each range begins. Counting only requests for no more than
the stock at hand, a range that wants no more than this in all is granted whole, so its sum tells what it leaves. Only
a range that wants more is folded to learn that. Some request of such a range is refused that the stock would have met at
its beginning, so less is left than that quantity: there are at most as many such ranges as different quantities, and
usually one or two, as little is left after the first.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekeeper import runtime

# The fold runs in Python workers; ship this module's code with it rather than relying on worker imports.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECISION_COLUMNS = ("seq", "product_id", "quantity", "granted", "stock_after")

# Largest number of one product's requests that the ordered fold takes in one task.
FOLD_ROWS = 2_000_000

# Requests that a task of the fold takes, about.
TASK_ROWS = 1_000_000

# A product's requests are cut into at most so many ranges.
MOST_RANGES = 100


def _fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide sorted requests; a row marked ``_begins`` sets the stock for those that follow it."""
    current, left = None, 0
    for batch in batches:
        begins, products, quantities = (batch.column(c).to_pylist() for c in ("_begins", "product_id", "quantity"))
        decided, granted, after = [], [], []
        for begin, product, quantity in zip(begins, products, quantities):
            grant = False
            if begin:
                current, left = product, quantity
            elif product == current and quantity <= left:
                left -= quantity
                grant = True
            decided.append(not begin and product == current)
            granted.append(grant)
            after.append(left)
        kept = [n for n in batch.schema.names if n != "_begins"]
        columns = [*(batch.column(n) for n in kept), pa.array(granted, pa.bool_()), pa.array(after, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [*kept, "granted", "stock_after"]).filter(pa.array(decided, pa.bool_()))


def _fold(requests: DataFrame, stocks: DataFrame, partitions: int) -> DataFrame:
    """``requests`` with ``granted`` and ``stock_after``, folded per (product_id, _range) from the ``stock`` in ``stocks``."""
    begins = stocks.select("product_id", "_range", F.col("stock").alias("quantity"), F.lit(0).cast("long").alias("seq"), F.lit(True).alias("_begins"))
    rows = requests.withColumn("_begins", F.lit(False)).unionByName(begins, allowMissingColumns=True)
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in requests.schema), T.StructField("granted", T.BooleanType()), T.StructField("stock_after", T.LongType())])
    # A shuffle on a hash of the keys is never taken for the partitioning of an earlier join, so it stays in the plan.
    return (
        rows.repartition(partitions, F.xxhash64("product_id", "_range"))
        .sortWithinPartitions("product_id", "_range", F.desc("_begins"), "seq")
        .mapInArrow(_fold_batches, schema)
    )


def _ranges(asked: DataFrame, often: dict[int, int], fold_rows: int) -> dict[int, list[int]]:
    """For each product in ``often`` (its number of requests), the last ``seq`` of every range but the last."""
    spark = asked.sparkSession
    wanted = spark.createDataFrame([(p,) for p in often], "product_id long")
    shares = [n / MOST_RANGES for n in range(1, MOST_RANGES)]
    found = asked.join(F.broadcast(wanted), "product_id").groupBy("product_id").agg(F.percentile_approx("seq", shares, 10 * MOST_RANGES).alias("ends"))
    ends = {}
    for row in found.collect():
        ranges = min(MOST_RANGES, math.ceil(often[row.product_id] / max(1, fold_rows)))
        ends[row.product_id] = sorted({row.ends[n * MOST_RANGES // ranges - 1] for n in range(1, ranges)})
    return ends


def _stocks_of_ranges(asked: DataFrame, stocks: dict[int, int], ends: dict[int, list[int]], partitions: int) -> list[tuple[int, int, int]]:
    """(product_id, _range, stock with which the range begins) for every range of the products in ``stocks``.

    ``asked`` has these products' requests with their ``_range`` and is read in every round. The driver holds one number for each
    range, so about one for every ``FOLD_ROWS`` requests.
    """
    spark = asked.sparkSession
    known, now = [], {product: (0, stock) for product, stock in stocks.items()}
    while now:
        state = spark.createDataFrame([(p, first, stock) for p, (first, stock) in now.items()], "product_id long, _first int, _stock long")
        open_ = asked.join(F.broadcast(state), "product_id").where("_range >= _first AND quantity <= _stock")
        sums = open_.groupBy("product_id", "_range").agg(F.sum("quantity").alias("wanted")).collect()
        wanted = {(r.product_id, r._range): r.wanted for r in sums}
        short = []
        for product, (first, stock) in now.items():
            for n in range(first, len(ends[product]) + 1):
                known.append((product, n, stock))
                if wanted.get((product, n), 0) > stock:
                    short.append(known[-1])
                    break
                stock -= wanted.get((product, n), 0)
        now = {}
        if short:
            begins = spark.createDataFrame(short, "product_id long, _range int, stock long")
            folded = _fold(asked.join(F.broadcast(begins), ["product_id", "_range"]).where("quantity <= stock").drop("stock"), begins, partitions)
            left = {r.product_id: r.stock for r in folded.groupBy("product_id").agg(F.min("stock_after").alias("stock")).collect()}
            # A range in which nothing is small enough leaves what it began with.
            now = {p: (n + 1, left.get(p, stock)) for p, n, stock in short if n < len(ends[p])}
    return known


def allocate(
    requests: DataFrame, products: DataFrame, fold_rows: int = FOLD_ROWS, keep: tuple[str, ...] = (), counts: DataFrame | None = None
) -> DataFrame:
    """Decide each request (seq, product_id, quantity) against ``products`` (product_id, stock_quantity).

    Requests must have distinct ``seq``, a known product and a positive quantity; they are read several times, so they
    should be a written table. Returns one row per request: seq, product_id, quantity, granted, stock_after, and
    the requests' columns in ``keep``. ``counts`` (product_id, n) tells how many requests each product has at most, where that
    is known already; it may name other products too.
    """
    spark = requests.sparkSession
    asked = requests.select("seq", "product_id", F.col("quantity").cast("long").alias("quantity"), *keep)
    stocks = products.select("product_id", F.lit(0).alias("_range"), F.col("stock_quantity").cast("long").alias("stock"))
    counts = asked.groupBy("product_id").agg(F.count("*").alias("n")) if counts is None else counts.where(F.col("product_id").isNotNull())
    often = F.when(F.col("n") > fold_rows, F.struct("product_id", "n"))
    total = counts.agg(F.sum("n").alias("n"), F.collect_list(often).alias("often")).first()
    partitions = max(spark.sparkContext.defaultParallelism, math.ceil((total.n or 0) / TASK_ROWS))
    ranged = asked.withColumn("_range", F.lit(0))
    if total.often:
        ends = _ranges(asked, {r.product_id: r.n for r in total.often}, fold_rows)
        cuts = F.broadcast(spark.createDataFrame(list(ends.items()), "product_id long, _ends array<long>"))
        number = F.size(F.filter("_ends", lambda end: end < F.col("seq")))
        hot = asked.select("seq", "product_id", "quantity").join(cuts, "product_id").withColumn("_range", number).drop("_ends")
        hot = runtime.materialize(hot, f"{runtime.new_work_dir(spark, 'allocation')}/often_wanted")
        at_first = {r.product_id: r.stock for r in stocks.join(cuts, "product_id").collect()}
        begins = spark.createDataFrame(_stocks_of_ranges(hot, at_first, ends, partitions), "product_id long, _range int, stock long")
        stocks = stocks.join(cuts, "product_id", "left_anti").unionByName(begins)
        ranged = asked.join(cuts, "product_id", "left").withColumn("_range", F.when(F.col("_ends").isNull(), 0).otherwise(number)).drop("_ends")
    return _fold(ranged, stocks, partitions).select(
        "seq",
        "product_id",
        F.col("quantity").cast(T.IntegerType()).alias("quantity"),
        "granted",
        F.col("stock_after").cast(T.IntegerType()).alias("stock_after"),
        *keep,
    )


def stock_after_allocation(products: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per product: initial stock, granted and refused request counts, granted units, final stock."""
    per_product = decisions.groupBy("product_id").agg(
        F.count(F.when(F.col("granted"), 1)).alias("granted_requests"),
        F.count(F.when(~F.col("granted"), 1)).alias("refused_requests"),
        F.sum(F.when(F.col("granted"), F.col("quantity").cast(T.LongType()))).alias("granted_units"),
    )
    return (
        products.select("product_id", F.col("stock_quantity").alias("initial_stock"))
        .join(per_product, "product_id", "left")
        .select(
            "product_id",
            F.col("initial_stock").cast(T.IntegerType()).alias("initial_stock"),
            F.coalesce("granted_requests", F.lit(0)).cast(T.LongType()).alias("granted_requests"),
            F.coalesce("refused_requests", F.lit(0)).cast(T.LongType()).alias("refused_requests"),
            F.coalesce("granted_units", F.lit(0)).cast(T.LongType()).alias("granted_units"),
        )
        .withColumn("final_stock", F.col("initial_stock").cast(T.LongType()) - F.col("granted_units"))
    )


def reduce_stock(products: DataFrame, decisions: DataFrame) -> DataFrame:
    """The next products table: stock lowered by granted quantities."""
    used = (
        decisions.where("granted")
        .groupBy("product_id")
        .agg(F.sum(F.col("quantity").cast(T.LongType())).alias("_used"))
    )
    cols = [
        (F.col("stock_quantity") - F.coalesce("_used", F.lit(0))).cast(T.IntegerType()).alias(c)
        if c == "stock_quantity"
        else F.col(c)
        for c in products.columns
    ]
    return products.join(used, "product_id", "left").select(*cols)
