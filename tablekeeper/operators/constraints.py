"""Integrity constraints as whole-table operators.

Spark's Parquet tables accept no primary key, unique, foreign key or check clause, so each rule is a query
that returns the offending rows:

* row rules (not-null, length, check) are evaluated together in one projection of one scan;
* a key rule is one aggregate on the key (partial aggregation before the shuffle, so a hot key costs nothing);
* a unique rule is one aggregate on the value plus a join back; only rows after the first holder offend;
* a reference rule is one anti join of the non-NULL references against the parent keys.

NULL rules follow the source schema: a check passes on unknown, a NULL reference passes, NULLs never clash on
a unique key. ``TableRules`` gathers a table's declared rules; ``violations`` returns one row per
(table_name, row_key, rule).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeeper.functions.text import trimmed_length


def fails_check(cond: Column) -> Column:
    """True where a CHECK condition is false; an unknown (NULL) result passes."""
    return ~F.coalesce(cond, F.lit(True))


def too_long(col: str, limit: int) -> Column:
    """True where text exceeds ``limit`` characters after trailing spaces are dropped; NULL passes."""
    return F.coalesce(trimmed_length(col) > limit, F.lit(False))


def row_rule_violations(df: DataFrame, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows (key, rule) for every row rule a row breaks, from a single projection of ``df``."""
    if not rules:
        return df.select(F.col(key).alias("row_key"), F.lit(None).cast("string").alias("rule")).limit(0)
    flags = F.array(*[F.when(broken, F.lit(name)) for name, broken in rules])
    return (
        df.select(F.col(key).alias("row_key"), F.filter(flags, lambda r: r.isNotNull()).alias("_rules"))
        .where(F.size("_rules") > 0)
        .select("row_key", F.explode("_rules").alias("rule"))
    )


def repeated_keys(df: DataFrame, *key: str) -> DataFrame:
    """Key values held by more than one row, once each (NULL keys included as their own value)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)


def later_holders(df: DataFrame, key: str, *value: str) -> DataFrame:
    """Rows whose ``value`` (one or more columns, none NULL) is already held by a row with a smaller ``key``.

    The first holder per value comes from one aggregate; joining it back keeps only the later holders. A
    value held by a large share of rows is combined map-side before the shuffle, and the join back is
    split by adaptive skew handling.
    """
    present = df.dropna(subset=[key, *value])
    first = present.groupBy(*value).agg(F.min(key).alias("_first"))
    return present.join(first, list(value)).where(F.col(key) > F.col("_first")).drop("_first")


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL reference ``fk`` names no ``parent.pk``."""
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")


@dataclass(frozen=True)
class TableRules:
    """The declared rules of one table."""

    table: str
    key: str
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    checks: dict[str, Column] = field(default_factory=dict)
    unique: tuple[str | tuple[str, ...], ...] = ()
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    key_rule: bool = False
    reference_rule_names: dict[str, str] = field(default_factory=dict)

    def row_rules(self) -> list[tuple[str, Column]]:
        rules: list[tuple[str, Column]] = [(f"not_null:{c}", F.col(c).isNull()) for c in self.required]
        rules += [(f"length:{c}", too_long(c, n)) for c, n in self.lengths.items()]
        rules += [(name, fails_check(cond)) for name, cond in self.checks.items()]
        return rules

    def unique_columns(self) -> list[tuple[str, ...]]:
        """The columns of each unique key; a key of one column may be declared by its name alone."""
        return [(key,) if isinstance(key, str) else key for key in self.unique]

    def reference_rule(self, col: str) -> str:
        return self.reference_rule_names.get(col, f"reference:{col}")


def violations(tables: dict[str, DataFrame], rules: TableRules) -> DataFrame:
    """One row per (table_name, row_key, rule) that a row of ``rules.table`` breaks."""
    df = tables[rules.table]
    key = rules.key
    parts = [row_rule_violations(df, key, rules.row_rules())]
    if rules.key_rule:
        parts.append(repeated_keys(df, key).select(F.col(key).alias("row_key"), F.lit("key").alias("rule")))
    for value in rules.unique_columns():
        parts.append(
            later_holders(df, key, *value).select(
                F.col(key).alias("row_key"), F.lit(f"unique:{'+'.join(value)}").alias("rule")
            )
        )
    for col, (parent, pk) in rules.references.items():
        parts.append(
            orphans(df, col, tables[parent], pk).select(
                F.col(key).alias("row_key"), F.lit(rules.reference_rule(col)).alias("rule")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.lit(rules.table).alias("table_name"), "row_key", "rule").distinct()


def tag_rules(df: DataFrame, key: str, rules: DataFrame) -> DataFrame:
    """``df`` with ``rules`` (the sorted rules its key breaks, NULL when none) and ``quarantined``.

    ``rules`` holds one row per offending key, so the left join keeps every row of ``df`` exactly once.
    """
    tagged = df.join(rules, F.col(key) == F.col("row_key"), "left")
    return tagged.select(*[df[c] for c in df.columns], "rules", F.col("row_key").isNotNull().alias("quarantined"))


def rules_per_key(offending: DataFrame) -> DataFrame:
    """Group offending rows into (row_key, sorted rules array)."""
    return offending.groupBy("row_key").agg(F.array_sort(F.collect_set("rule")).alias("rules"))
