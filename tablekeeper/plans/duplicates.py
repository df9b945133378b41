"""Duplicate readers and books: rows that share an email or an ISBN become one, and what named the others names it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeeper import runtime
from tablekeeper.operators.hot_keys import join_hot
from tablekeeper.sources import published
from tablekeeper.sources import tables as S

#: Tables with duplicates: the column whose value tells them, and the column under which other tables name their rows.
MERGED = {"circ_readers": ("email", "reader_id"), "circ_books": ("isbn", "book_id")}
#: Tables that name those rows, each with the column that tells its own rows apart in the report.
NAMING = {"library_cards": "id", "book_authors": "author_id", "loans": "id"}


def replaced_ids(rows: DataFrame, column: str) -> DataFrame:
    """(old_id, new_id) for rows with the same ``column`` as a row of smaller id, the smallest being the new one.

    Ids are unique and compare as text. Rows with a NULL there have no duplicates.
    """
    groups = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.min("id").alias("new_id"), F.count("*").alias("n")).where("n > 1")
    same = join_hot(rows.select("id", column), groups.drop("n"), column, counts=groups.select(column, "n"))
    return same.where("id <> new_id").select(F.col("id").alias("old_id"), "new_id")


def merge_duplicates(tables: dict[str, DataFrame], out_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge duplicate readers and books, and point cards, author links and loans to the rows that stay.

    Returns (changes, next tables). A change is table_name, column_name ('id' for a removed row), row_id, old_id and
    new_id; a loan can have two. Author links that are equal afterwards become one; references to unknown rows stay.
    Writes the pairs of old and new ids below ``out_dir``, as every table is compared with them.
    """
    after, changes = dict(tables), []
    change = lambda name, column, row_id: (F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.col(row_id).alias("row_id"), "old_id", "new_id")
    for name, (same, reference) in MERGED.items():
        replaced = runtime.materialize(replaced_ids(tables[name], same), f"{out_dir}/replaced/{name}")
        changes.append(replaced.select(*change(name, "id", "old_id")))
        after[name] = tables[name].join(replaced, F.col("id") == F.col("old_id"), "left_anti")
        renamed = replaced.withColumn(reference, F.col("old_id"))
        for child, row_id in NAMING.items():
            if reference not in tables[child].columns:
                continue
            # Only rows that name a replaced row are reported, so the original table serves both of a loan's columns.
            changes.append(join_hot(tables[child], renamed, reference).select(*change(child, reference, row_id)))
            pointed = join_hot(after[child], renamed, reference, "left").withColumn(reference, F.coalesce("new_id", reference))
            after[child] = pointed.select(*tables[child].columns)
    after["book_authors"] = after["book_authors"].distinct()
    return reduce(DataFrame.unionByName, changes), after


def run_merge_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Merge the circulation tables' duplicates, publish the five next tables together, and return the changes."""
    store = runtime.new_work_dir(spark, "merge_duplicates")
    changes, after = merge_duplicates(S.load_many(spark, root, [*MERGED, *NAMING]), f"{store}/work")
    changes = runtime.materialize(changes, f"{store}/changes")
    published.publish(spark, store, after)
    return changes
