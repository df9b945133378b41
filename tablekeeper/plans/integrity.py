"""One integrity report across the lending, shop and circulation tables.

Every domain's violations (table_name, row_key, rule) are unioned - row keys cast to text so the domains
share one shape - and counted once per (table_name, rule) as distinct offending row keys. All checks of one
table are planned together, so Catalyst prunes each scan to the columns its rules read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekeeper.operators import constraints as C
from tablekeeper.plans import circulation as circ
from tablekeeper.plans import lending as lend
from tablekeeper.plans import shop as shp
from tablekeeper.sources import specs
from tablekeeper.sources import tables as S


def borrowing_violations(lending: dict[str, DataFrame]) -> DataFrame:
    """'key' once per repeated borrow_id; 'reference:*' once per distinct borrowing with an orphan."""
    b = lending["borrowings"]
    repeated = C.repeated_keys(b, "borrow_id").select(
        F.col("borrow_id").alias("row_key"), F.lit("key").alias("rule")
    )
    parts = [repeated]
    for col, (parent, pk) in specs.REFERENCES["borrowings"].items():
        parts.append(
            C.orphans(b, col, lending[parent], pk).select(
                F.col("borrow_id").alias("row_key"), F.lit(f"reference:{col}").alias("rule")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.lit("borrowings").alias("table_name"), "row_key", "rule")


def _as_text(df: DataFrame, key: str = "row_key") -> DataFrame:
    return df.select("table_name", F.col(key).cast(T.StringType()).alias("row_key"), "rule")


def integrity_report(
    lending: dict[str, DataFrame], shop: dict[str, DataFrame], circulation: dict[str, DataFrame], current_year: int
) -> DataFrame:
    """(table_name, rule, violations) for every rule broken at least once."""
    loan_rules = (
        circ.validate_loans(circulation)
        .select("id", F.explode("rules").alias("rule"))
        .select(F.lit("loans").alias("table_name"), F.col("id").alias("row_key"), "rule")
    )
    parts = [
        _as_text(lend.validate_lending_catalog(lending)),
        _as_text(borrowing_violations(lending)),
        _as_text(shp.validate_shop_tables(shop)),
        _as_text(circ.validate_circulation_catalog(circulation, current_year), "row_id"),
        _as_text(loan_rules),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.groupBy("table_name", "rule").agg(F.countDistinct("row_key").cast(T.LongType()).alias("violations"))


def run_integrity_report(spark: SparkSession, root: str, current_year: int | None = None) -> DataFrame:
    return integrity_report(
        S.lending(spark, root),
        S.shop(spark, root),
        S.circulation(spark, root),
        current_year or specs.current_year(),
    )
