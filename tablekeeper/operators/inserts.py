"""Inserting a batch with the outcome that one-by-one inserts in a given order would have.

A row is refused when it breaks a rule of its own (length, required column, check), when an earlier accepted row holds
the same value of a unique key, or when it refers to a row that isn't there. Refused rows leave no trace: they block
nothing, and rows that refer to them are refused in turn. A unique key may span several columns.

* ``with_clashes``  - which unique key, if any, an earlier accepted row already holds;
* ``insert_rows``   - the outcome of every row of a batch under all rules of its table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeeper import runtime
from tablekeeper.operators.constraints import TableRules, fails_check, too_long
from tablekeeper.operators.mutations import first_reason


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _accepted(rows: DataFrame, keys: list[list[str]], folder: str) -> list[DataFrame]:
    """The rows (``_seq`` and key columns) that one-by-one inserts accept, in parts.

    Each round accepts the rows that come first on every key among those still undecided, and drops the rows that
    clash with them. The earliest undecided row always wins, so every round makes progress; there are as many rounds
    as the longest chain of clashes. NULL in any column of a key never clashes. With one key, the first row of each value is
    accepted, so nothing is written; rows with NULL in it are left out then, as they hold no value.
    """
    if len(keys) == 1:
        return [rows.dropna(subset=keys[0]).groupBy(*keys[0]).agg(F.min("_seq").alias("_seq"))]
    parts: list[DataFrame] = []
    undecided = rows
    while True:
        tagged, first = undecided, F.lit(True)
        for n, key in enumerate(keys):
            least = undecided.dropna(subset=key).groupBy(*key).agg(F.min("_seq").alias(f"_least{n}"))
            tagged = tagged.join(least, key, "left")
            first = first & F.coalesce(F.col(f"_least{n}") == F.col("_seq"), F.lit(True))
        state = runtime.materialize(tagged.select(*rows.columns, first.alias("_first")), f"{folder}/round_{len(parts)}")
        winners = state.where("_first").drop("_first")
        parts.append(winners)
        undecided = state.where("NOT _first").drop("_first")
        for key in keys:
            undecided = undecided.join(winners.select(*key), key, "left_anti")
        if undecided.isEmpty():
            return parts


def with_clashes(
    rows: DataFrame, keys: dict[str, list[str]], seq: str, folder: str,
    eligible: Column | None = None, existing: DataFrame | None = None,
) -> DataFrame:
    """Add ``clash``: the name of the first of ``keys`` that an earlier accepted row holds, else NULL.

    ``keys`` maps a name to its columns, in the order in which they are checked; ``seq`` gives the order of the rows
    and is distinct. Rows for which ``eligible`` is not true are never accepted. ``existing`` rows come before all
    others. ``rows`` is read several times, so it should be a written table.
    """
    used = list(dict.fromkeys(c for key in keys.values() for c in key))
    held = {}
    for name, key in keys.items():
        if existing is not None:
            held[name] = existing.dropna(subset=key).select(*key).distinct()
    entering = rows.where(F.coalesce(F.lit(True) if eligible is None else eligible, F.lit(False))).select(F.col(seq).alias("_seq"), *used)
    for name, before in held.items():
        entering = entering.join(before, keys[name], "left_anti")
    accepted = reduce(DataFrame.unionByName, _accepted(entering, list(keys.values()), folder))

    out, reasons = rows, []
    for n, (name, key) in enumerate(keys.items()):
        # At most one accepted row holds a value, so these joins keep the number of rows.
        holder = accepted.dropna(subset=key).select(*key, F.col("_seq").alias(f"_holder{n}"))
        out = out.join(holder, key, "left")
        taken = F.col(f"_holder{n}") < F.col(seq)
        if name in held:
            out = out.join(held[name].withColumn(f"_held{n}", F.lit(True)), key, "left")
            taken = F.coalesce(taken, F.lit(False)) | F.col(f"_held{n}").isNotNull()
        reasons.append((name, taken))
    return out.select(*rows.columns, first_reason(reasons).alias("clash"))


def insert_rows(
    batch: DataFrame, rules: TableRules, folder: str, order_by: tuple[str, ...] = (),
    parents: dict[str, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Insert ``batch`` into an empty table under ``rules``; returns (batch columns with ``outcome``, inserted rows).

    ``outcome`` is the first that applies of 'length', 'not_null', 'check', 'unique' and 'reference', else 'inserted'.
    Text over its limit by spaces only is cut, and unique keys compare the cut text. ``parents`` holds the inserted
    rows of the tables referred to; a reference to a table that is not among them passes, as does NULL.
    Rows enter in the order of ``order_by``, equal ones in any order. An empty batch gives empty results.
    """
    parents = parents or {}
    columns = batch.columns
    cut = {c: F.when(F.char_length(c) > n, F.substring(c, 1, n)).otherwise(F.col(c)) for c, n in rules.lengths.items()}
    own = first_reason([
        ("length", _any([too_long(c, n) for c, n in rules.lengths.items()])),
        ("not_null", _any([F.col(c).isNull() for c in rules.required])),
        ("check", _any([fails_check(c) for c in rules.checks.values()])),
    ])
    # Only text that may be cut needs a second column to be compared by.
    keys = {"+".join(key): [f"_key_{c}" if c in cut else c for c in key] for key in rules.unique_columns()}
    key_values = {f"_key_{c}": cut[c] for key in rules.unique_columns() for c in key if c in cut}
    state = batch.select(*columns, own.alias("_own"), *(v.alias(n) for n, v in key_values.items()))
    orphan = F.lit(False)
    for col, (parent, pk) in rules.references.items():
        if parent in parents:
            known = parents[parent].select(F.col(pk).alias(f"_parent_{col}")).dropna().distinct()
            state = state.join(known, F.col(col) == F.col(f"_parent_{col}"), "left")
            orphan = orphan | (F.col(col).isNotNull() & F.col(f"_parent_{col}").isNull())
    # The row number sets equal rows apart; writing the rows fixes it.
    state = state.select(
        *columns, "_own", *key_values, orphan.alias("_orphan"),
        F.monotonically_increasing_id().alias("_row"),
    )
    state = runtime.materialize(state, f"{folder}/state").withColumn("_order", F.struct(*order_by, "_row"))
    found = with_clashes(state, keys, "_order", f"{folder}/rounds", eligible=F.col("_own").isNull() & ~F.col("_orphan"))
    outcome = F.coalesce(
        "_own", F.when(F.col("clash").isNotNull(), F.lit("unique")), F.when(F.col("_orphan"), F.lit("reference")), F.lit("inserted")
    )
    decided = runtime.materialize(found.select(*columns, outcome.alias("outcome")), f"{folder}/outcomes")
    inserted = decided.where(F.col("outcome") == "inserted").select(*(cut.get(c, F.col(c)).alias(c) for c in columns))
    return decided, inserted
