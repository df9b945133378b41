"""Published tables: later jobs and views find the newest version of a table by its name.

A job publishes the tables it changed together. Their files go to a new folder first; then one small file, the version's
list of tables and folders, makes all of them current at once. Versions only ever get added. ``attach`` points a catalog
database at the current folders, so a view defined there once follows every later version.

One job publishes to a store at a time; readers need no coordination.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tablekeeper import runtime

_LIST = "table_name string, path string, source string, version int"


def versions(spark: SparkSession, store: str) -> DataFrame:
    """All versions: table_name, path, source and version; no rows for a new store."""
    try:
        return spark.read.schema(_LIST).parquet(f"{store}/versions")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LIST)


def current(spark: SparkSession, store: str) -> dict[str, Row]:
    """Each table's newest version. The list is as long as there are tables."""
    newest = versions(spark, store).groupBy("table_name").agg(F.max_by(F.struct("path", "source"), "version").alias("newest"))
    return {r.table_name: r.newest for r in newest.collect()}


def replaced(spark: SparkSession, store: str) -> DataFrame:
    """Folders that a newer version replaced, by table_name, path and version; nobody finds them by name any more."""
    return versions(spark, store).withColumn("_newest", F.max("version").over(Window.partitionBy("table_name"))).where(
        "version < _newest").select("table_name", "path", "version")


def new_folder(store: str) -> str:
    """A folder for tables that are not current yet."""
    return f"{store}/tables/{uuid.uuid4().hex[:12]}"


def announce(spark: SparkSession, store: str, paths: dict[str, str], source: str | None = None) -> int:
    """Make written tables current together; returns the new version's number. ``source`` tells what they were made from."""
    number = (versions(spark, store).agg(F.max("version")).first()[0] or 0) + 1
    listed = spark.createDataFrame([(name, path, source) for name, path in paths.items()], "table_name string, path string, source string")
    runtime.write_table(listed.coalesce(1), f"{store}/versions/version={number}", mode="error")
    return number


def publish(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> int:
    """Write ``tables`` and make them current together; returns the new version's number.

    A run that fails on the way leaves the earlier versions current.
    """
    folder = new_folder(store)
    for name, df in tables.items():
        runtime.write_table(df, f"{folder}/{name}")
    return announce(spark, store, {name: f"{folder}/{name}" for name in tables})


def read(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The newest version of table ``name``."""
    return spark.read.parquet(current(spark, store)[name].path)


def attach(spark: SparkSession, store: str, database: str) -> None:
    """Point the tables of a catalog ``database`` at their newest versions; views there follow."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{store}/catalog'")
    for name, (path, _) in current(spark, store).items():
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(f"{database}.{name}")
        else:
            spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{path}'")
