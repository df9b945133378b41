"""Table layouts that serve lookups, in place of the source's indexes.

* ``keep_covering``  - a narrow copy partitioned by a filter column of few values, made only if there is none of the
  source as it is now; a filter on that column then reads its partition alone.
* ``keep_bucketed``  - a fact table bucketed on its leading join key and sorted on the join keys; a join or lookup on the
  key reads buckets without a shuffle.
* ``keep_clustered`` - a copy range-partitioned and sorted on a lookup key, with Parquet bloom filters on it; statistics
  of row groups and the filters skip data when few keys are looked up.

Copies live in a store, one for each source folder, where later jobs find them by name. A new copy is written beside the
earlier one and takes its name when it is complete, so lookups never see half a copy.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeeper import runtime
from tablekeeper.sources import published

#: Rows of a bucket or file, which one task sorts and writes: about a hundred MB for tables of a few columns.
ROWS_PER_FILE = 1_000_000


def store_of(spark: SparkSession, root: str) -> str:
    """Where copies of the tables at ``root`` are kept."""
    return f"{runtime.checkpoint_root(spark)}/tablekeeper/layouts/{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def files_for(df: DataFrame, rows: int = ROWS_PER_FILE) -> int:
    """How many files of so many rows ``df`` makes."""
    return max(1, -(-df.count() // rows))


def state_of(table: DataFrame) -> str:
    """Names the files that ``table`` is read from, with their sizes and times: equal as long as they are unchanged."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = table.select(file.alias("file")).distinct()
    found = files.agg(F.count("*"), F.bit_xor(F.xxhash64("file")), F.bit_xor(F.xxhash64(F.lit(1), "file"))).first()
    return "-".join(map(str, found))


def keep_covering(df: DataFrame, store: str, name: str, key: str, include: list[str], state: str) -> DataFrame:
    """The copy ``name`` with ``key`` and ``include``, partitioned by ``key``.

    A copy made when the source was in the same ``state`` is left as it is; otherwise a new one is written.
    """
    spark = df.sparkSession
    kept = published.current(spark, store).get(name)
    if kept is None or kept.source != state:
        path = f"{published.new_folder(store)}/{name}"
        # Rows of a frequent value are divided among several tasks; each task writes few values.
        df.select(key, *include).hint("rebalance", key).write.partitionBy(key).parquet(path)
        published.announce(spark, store, {name: path}, state)
    return published.read(spark, store, name)


def keep_bucketed(df: DataFrame, store: str, name: str, keys: list[str], rows: int = ROWS_PER_FILE) -> DataFrame:
    """Bucket ``df`` on its leading key and sort each bucket on ``keys``; the catalog table ``name`` then reads this copy.

    Bucketing on the leading key alone keeps bucket pruning for lookups on it.
    """
    buckets = files_for(df, rows)
    path = f"{published.new_folder(store)}/{name}"
    dealt = df.hint("rebalance", buckets, keys[0])
    dealt.write.mode("overwrite").bucketBy(buckets, keys[0]).sortBy(*keys).option("path", path).saveAsTable(name)
    published.announce(df.sparkSession, store, {name: path})
    return df.sparkSession.table(name)


def keep_clustered(df: DataFrame, store: str, name: str, key: str, rows: int = ROWS_PER_FILE) -> DataFrame:
    """Write ``df`` in ranges of ``key``, sorted within files, with bloom filters for ``key``, as the copy ``name``.

    Rows of one key are ranged by their other values, so a frequent key fills several files next to each other.
    """
    path = f"{published.new_folder(store)}/{name}"
    dealt = df.repartitionByRange(files_for(df, rows), F.col(key), F.xxhash64(*df.columns))
    dealt.sortWithinPartitions(key).write.option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path)
    published.announce(df.sparkSession, store, {name: path})
    return published.read(df.sparkSession, store, name)


def lookup(stored: DataFrame, key: str, wanted: DataFrame | list) -> DataFrame:
    """Rows of ``stored`` whose ``key`` is in ``wanted``, a list of keys or a DataFrame whose first column has them.

    A list becomes a filter that reaches the files. A DataFrame stays distributed, whatever its size.
    """
    if isinstance(wanted, list):
        return stored.where(F.col(key).isin(wanted))
    return stored.join(wanted.select(F.col(wanted.columns[0]).alias("_wanted")), F.col(key) == F.col("_wanted"), "left_semi")
