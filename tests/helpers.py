"""Small helpers shared by the tests."""

from __future__ import annotations

import decimal

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tablekeeper.sources.tables import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df_or_list) -> list[tuple]:
    data = df_or_list.collect() if isinstance(df_or_list, DataFrame) else df_or_list
    out = [tuple(norm(v) for v in r) for r in data]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(sql: str, tables: dict[str, DataFrame]) -> list[tuple]:
    """Run ``sql`` in DuckDB over the given Spark tables, registered under their names."""
    con = duckdb.connect()
    for name, df in tables.items():
        pdf = df.toPandas()
        con.register(f"{name}_df", pdf)
        casts = ", ".join(
            f'CAST("{f.name}" AS {_duck_type(f.dataType.simpleString())}) AS "{f.name}"' for f in df.schema.fields
        )
        con.sql(f'CREATE VIEW {name} AS SELECT {casts} FROM {name}_df')
    return rows(con.sql(sql).fetchall())


def _duck_type(spark_type: str) -> str:
    mapping = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "date": "DATE", "boolean": "BOOLEAN",
               "timestamp_ntz": "TIMESTAMP", "double": "DOUBLE"}
    if spark_type.startswith("decimal"):
        return spark_type.upper()
    return mapping[spark_type]
