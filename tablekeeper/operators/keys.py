"""Key generation and ordered running totals that stay parallel.

A plain ``row_number() over (order by seq)`` runs in one task. Instead rows are cut into buckets by value of
the ordering column, each bucket is numbered on its own, and a small table of bucket offsets (one row per
bucket; its size is the bucket count, which is derived from the row count) is broadcast back. The same idea
gives running totals within a group whose rows may be a large share of the table.

* ``with_serial``    - dense integer keys ``start + 1, start + 2, ...`` in order of a column (SERIAL);
* ``running_total``  - per group, the sum of a value over rows up to and including the current one;
* ``with_uuid``      - random UUID text keys, or stable ones derived from a natural key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekeeper import runtime
from tablekeeper.functions.text import uid

ROWS_PER_BUCKET = 1_000_000
# Equal-width buckets are used only when the key range is at most this many times the row count.
DENSE_SPREAD = 4


def _is_integral(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, T.IntegralType)


def value_buckets(
    df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET, stats_source: DataFrame | None = None
) -> DataFrame:
    """Add ``_bucket``: a bucket number that rises with ``order_col`` (see ``_value_buckets``)."""
    return _value_buckets(df, order_col, rows_per_bucket, stats_source)[0]


def _value_buckets(
    df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET, stats_source: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """``df`` with ``_bucket``, a bucket number that rises with ``order_col`` (distinct values), and the count.

    Up to ``rows_per_bucket`` rows form one bucket. Otherwise distinct integers spread over a range at most ``DENSE_SPREAD`` times their count use equal-width
    buckets over [min, max], a pure function of the value; a bucket then holds at most about
    ``DENSE_SPREAD x rows_per_bucket`` rows. Any other column (sparse or clustered values, text, dates)
    uses Spark's range partitioning, whose sampled bounds follow the actual distribution; the assignment
    is then written to the checkpoint directory so that every later read sees the same buckets.
    ``stats_source`` (a cheaper table holding the same values, such as the input of an expensive plan)
    supplies min, max and count when given.
    """
    stats = (df if stats_source is None else stats_source).agg(
        F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    n = int(stats["n"] or 0)
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if n == 0 or buckets == 1 or stats["lo"] == stats["hi"]:
        return df.withColumn("_bucket", F.lit(0)), 1
    if _is_integral(df, order_col) and int(stats["hi"]) - int(stats["lo"]) + 1 <= DENSE_SPREAD * n:
        lo, hi = int(stats["lo"]), int(stats["hi"])
        width = (hi - lo + 1) / buckets
        raw = F.floor((F.col(order_col) - F.lit(lo)).cast("double") / F.lit(width))
        return df.withColumn("_bucket", F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("int")), buckets
    ranged = df.repartitionByRange(buckets, order_col).withColumn("_bucket", F.spark_partition_id())
    return runtime.reliable_checkpoint(ranged), buckets


def _bucket_offsets(bucketed: DataFrame, group_cols: list[str], value: Column) -> DataFrame:
    """Per (group, bucket): the total of ``value`` over all earlier buckets of the group."""
    sums = bucketed.groupBy(*group_cols, "_bucket").agg(F.sum(value).alias("_s"))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(*group_cols, "_bucket", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_prior"))


def with_serial(
    df: DataFrame, order_col: str, name: str, start: int = 0, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``name`` = start + the 1-based rank of ``order_col`` (values must be distinct)."""
    bucketed, buckets = _value_buckets(df, order_col, rows_per_bucket)
    within = Window.partitionBy("_bucket").orderBy(order_col)
    if buckets == 1:
        # At most ``rows_per_bucket`` rows: one window, no offsets.
        return bucketed.withColumn(
            name, (F.lit(start) + F.row_number().over(within)).cast(T.LongType())
        ).drop("_bucket")
    offsets = _bucket_offsets(bucketed, [], F.lit(1))
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.lit(start) + F.col("_prior") + F.row_number().over(within)).cast(T.LongType()))
        .drop("_bucket", "_prior")
    )


def running_total(
    df: DataFrame,
    group_col: str,
    order_col: str,
    value: str,
    name: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    stats_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``: per ``group_col``, the sum of ``value`` over rows with ``order_col`` up to this row.

    A group holding a large share of rows is split into ordered buckets; each bucket's running sum starts
    from the group's total over earlier buckets.
    """
    bucketed, buckets = _value_buckets(df, order_col, rows_per_bucket, stats_source)
    within = (
        Window.partitionBy(group_col, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    if buckets == 1:
        return bucketed.withColumn(name, F.sum(value).over(within)).drop("_bucket")
    offsets = _bucket_offsets(bucketed, [group_col], F.col(value))
    return (
        bucketed.join(offsets, [group_col, "_bucket"])
        .withColumn(name, F.col("_prior") + F.sum(value).over(within))
        .drop("_bucket", "_prior")
    )


def with_uuid(df: DataFrame, name: str = "id", from_cols: list[str] | None = None, tag: str = "row") -> DataFrame:
    """Add UUID text keys: random ones, or derived from ``from_cols`` when reruns must agree.

    Random keys are not repeatable; write the keyed rows out before any child refers to them.
    """
    if from_cols:
        natural = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in from_cols])
        return df.withColumn(name, uid(tag, natural))
    return df.withColumn(name, F.expr("uuid()"))


def max_key(df: DataFrame, col: str, empty: int = 0) -> int:
    """The largest value of an integer key, ``empty`` for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else empty
