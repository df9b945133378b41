"""Joins in which one key may hold a large share of the rows.

A shuffle sends all rows of a key to one task. Here keys with more rows than a task should take are measured first;
their rows are dealt over several parts, and the few rows that match them are copied to each part. Every other key joins
as usual. Keys over the limit are at most the number of rows divided by it, so the list of them is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task may take.
HOT_ROWS = 1_000_000


def join_hot(
    rows: DataFrame, others: DataFrame, key: str, how: str = "inner", counts: DataFrame | None = None, hot_rows: int | None = None
) -> DataFrame:
    """Join ``rows`` to ``others``, which has few rows per key, on ``key``; ``how`` is 'inner' or 'left'.

    ``counts`` (``key``, ``n``) tells how many rows each key has where that is known already. Rows are dealt by all
    their columns, so rows of a hot key should differ in some, such as a sequence number. Streamed rows can't be measured
    ahead and come in small batches; they join as usual.
    """
    if rows.isStreaming:
        return rows.join(others, key, how)
    hot_rows = hot_rows or HOT_ROWS
    counts = rows.groupBy(key).agg(F.count("*").alias("n")) if counts is None else counts
    hot = counts.where((F.col("n") > hot_rows) & F.col(key).isNotNull()).select(key, F.ceil(F.col("n") / hot_rows).alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn("_part", F.pmod(F.xxhash64(*rows.columns), parts)).drop("_parts")
    copied = others.join(F.broadcast(hot), key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_parts")
    return dealt.join(copied, [key, "_part"], how).drop("_part")
