"""Bounded samples of labelled rows, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def held_out(id_col: str = "doc_id") -> F.Column:
    """True for the fifth of the rows that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def per_group(rows: DataFrame, group: str, id_col: str, limit: int) -> DataFrame:
    """Up to ``limit`` rows of each group, picked and numbered (column ``nth``) by a hash of the id.

    For groups that are few by nature, such as languages or labels. Ids are picked first and texts fetched after:
    a group's count thins its ids to a few times the number wanted, so ranking them never gathers a whole group in
    one task. Both broadcasts are bounded, by the number of groups and by ``limit`` times that. Rows whose group is
    null are left out; of rows with equal ids, all or none are picked.
    """
    pick = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 30))
    ids = rows.select(group, id_col, pick.alias("_pick"))
    counts = ids.groupBy(group).agg(F.count("*").alias("_rows"))
    thin = ids.join(F.broadcast(counts), group).where(F.col("_pick") < F.lit(8.0 * limit * (1 << 30)) / F.col("_rows"))
    ranked = thin.distinct().withColumn("nth", F.row_number().over(Window.partitionBy(group).orderBy("_pick", id_col)))
    picked = ranked.where(F.col("nth") <= limit).select(group, id_col, "nth")
    return rows.join(F.broadcast(picked), [group, id_col])
