"""Set-based inserts, updates and deletes on immutable table snapshots.

Parquet tables cannot be changed in place, so every operator returns the next snapshot as a DataFrame; the
caller writes it to a new location.

* ``first_reason``   - a guard chain: the first true condition names the reason a row is refused;
* ``with_defaults``  - fill columns an insert leaves out with their declared defaults (explicit NULLs stay);
* ``delete_related`` - delete parent rows, refusing those with restricting children and cascading the rest;
* ``delete_unreferenced`` - ask to delete rows of several related tables, where only unreferenced rows may go.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekeeper import runtime
from tablekeeper.sources import specs
from tablekeeper.sources.tables import SCHEMAS


def first_reason(rules: list[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose condition is true; NULL when none is (unknown falls through)."""
    return F.coalesce(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for reason, cond in rules])


def _default_value(default: object, as_of: dt.datetime | dt.date | None) -> Column:
    if default == "today":
        return F.lit(as_of).cast(T.DateType()) if as_of is not None else F.current_date()
    if default == "now":
        return F.lit(as_of).cast(T.TimestampNTZType()) if as_of is not None else F.localtimestamp()
    return F.lit(default)


def with_defaults(
    rows: DataFrame, table: str, as_of: dt.datetime | dt.date | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """Complete inserted ``rows`` to the table's columns.

    Columns present in ``rows`` are kept as given (an explicit NULL stays NULL); absent columns take their
    declared default, or NULL without one. ``as_of`` fixes 'today' and 'now' for the whole call.
    """
    schema = schema or SCHEMAS[table]
    defaults = specs.DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(_default_value(defaults[f.name], as_of).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def _children(parent: str, tables: dict[str, DataFrame]) -> list[tuple[str, str, str, str]]:
    """(child table, child column, parent key, action) for every reference to ``parent`` among ``tables``."""
    out = []
    for child, refs in specs.REFERENCES.items():
        if child not in tables:
            continue
        for col, (p, pk) in refs.items():
            if p == parent:
                out.append((child, col, pk, specs.ON_DELETE.get((child, col), specs.RESTRICT)))
    return out


def delete_related(
    tables: dict[str, DataFrame],
    table: str,
    key: str,
    keys: DataFrame,
    row_ids: dict[str, str] | None = None,
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Delete rows of ``table`` whose ``key`` is in ``keys`` (column ``key``), following delete actions.

    A key with any child row under a restricting reference is refused (reason 'restricted_by:<child>');
    the rest are deleted, and child rows under cascading references are deleted with them, recursively.
    Returns (next tables, removed rows as (table_name, row_id), refused keys as (key, reason)).
    ``row_ids`` names the column reported as ``row_id`` for each table (default: its first column).
    """
    row_ids = row_ids or {}
    requested = keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    refused_parts = []
    for child, col, pk, action in _children(table, tables):
        if action != specs.RESTRICT:
            continue
        blocked = requested.join(
            tables[child].select(F.col(col).alias("_c")), F.col("_k") == F.col("_c"), "left_semi"
        )
        refused_parts.append(blocked.select("_k", F.lit(f"restricted_by:{child}").alias("reason")))
    if refused_parts:
        refused = refused_parts[0]
        for part in refused_parts[1:]:
            refused = refused.unionByName(part)
        refused = refused.groupBy("_k").agg(F.min("reason").alias("reason"))
        deleting = requested.join(refused.select("_k"), "_k", "left_anti")
    else:
        refused = requested.select("_k", F.lit(None).cast("string").alias("reason")).limit(0)
        deleting = requested

    nxt = dict(tables)
    removed_parts = []
    pending = [(table, key, deleting)]
    while pending:
        name, pk, doomed = pending.pop(0)
        df = nxt[name]
        rid = row_ids.get(name, df.columns[0])
        gone = df.join(doomed, F.col(pk) == F.col("_k"), "left_semi")
        removed_parts.append(gone.select(F.lit(name).alias("table_name"), F.col(rid).cast("string").alias("row_id")))
        nxt[name] = df.join(doomed, F.col(pk) == F.col("_k"), "left_anti")
        for child, col, child_pk, action in _children(name, nxt):
            if action == specs.CASCADE and pk == child_pk:
                child_rows = nxt[child].join(doomed, F.col(col) == F.col("_k"), "left_semi")
                child_key = row_ids.get(child, nxt[child].columns[0])
                if child_key == col or not _children(child, nxt):
                    # Nothing hangs on these rows, so what they refer to is all that tells them apart: a link table's
                    # first column would take other parents' links with it.
                    nxt[child] = nxt[child].join(doomed, F.col(col) == F.col("_k"), "left_anti")
                    removed_parts.append(
                        child_rows.select(F.lit(child).alias("table_name"), F.col(child_key).cast("string").alias("row_id"))
                    )
                else:
                    pending.append((child, child_key, child_rows.select(F.col(child_key).alias("_k"))))
    removed = removed_parts[0]
    for part in removed_parts[1:]:
        removed = removed.unionByName(part)
    return nxt, removed, refused.withColumnRenamed("_k", key)


def delete_unreferenced(
    tables: dict[str, DataFrame], requested: list[str], folder: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Ask to delete every row of the ``requested`` tables, where a reference from a remaining row refuses the delete.

    Tables are taken children first, so a row's fate depends on which rows below it stayed: a parent goes once
    everything that named it has gone. References among ``tables`` come from the declared ones; NULL references and
    those that name no row block nothing. The next version of each table is written to ``<folder>/next`` before its
    parents are decided. Returns (table_name, row_key, outcome: 'referenced' or 'deleted') and the next tables.
    """
    children = {name: [c for c in _children(name, tables) if c[0] != name] for name in tables}
    order = TopologicalSorter({name: {child for child, *_ in children[name]} for name in tables}).static_order()
    nxt: dict[str, DataFrame] = {}
    outcomes = []
    for name in order:
        df = tables[name]
        if name not in requested:
            nxt[name] = runtime.materialize(df, f"{folder}/next/{name}")
            continue
        key = df.columns[0]
        # One row per named key: a row that very many others name is one row before it moves.
        named = [nxt[child].select(F.col(col).alias("_named")).dropna().distinct() for child, col, *_ in children[name]]
        if named:
            blocked = reduce(DataFrame.unionByName, named).distinct()
            checked = df.join(blocked, F.col(key) == F.col("_named"), "left").withColumn(
                "outcome", F.when(F.col("_named").isNotNull(), F.lit("referenced")).otherwise(F.lit("deleted"))
            ).drop("_named")
        else:
            checked = df.withColumn("outcome", F.lit("deleted"))
        checked = runtime.materialize(checked, f"{folder}/checked/{name}")
        nxt[name] = runtime.materialize(checked.where(F.col("outcome") == "referenced").select(*df.columns), f"{folder}/next/{name}")
        outcomes.append(checked.select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), "outcome"))
    return reduce(DataFrame.unionByName, outcomes), nxt
