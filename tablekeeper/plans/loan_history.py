"""Loans over time: monthly files of changes, and a view of open loans that follows the published tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeeper import runtime
from tablekeeper.operators import changes as ch
from tablekeeper.plans.circulation import LOAN_COLUMNS
from tablekeeper.sources import published
from tablekeeper.sources import tables as S

DATABASE = "circulation"

# Open loans with the reader to write to and the book to ask for.
DEBTORS_VIEW = """
CREATE OR REPLACE VIEW {database}.active_debtors AS
WITH still_out AS (SELECT id AS loan_id, reader_id, book_id, loan_date FROM {database}.loans WHERE NOT is_returned),
     people AS (SELECT id AS reader_id, email FROM {database}.circ_readers),
     titles AS (SELECT id AS book_id, title AS book_title FROM {database}.circ_books)
SELECT loan_id, email, book_title, loan_date FROM still_out JOIN people USING (reader_id) JOIN titles USING (book_id)
"""


# ---------------------------------------------------------------------------------------------------------
# Changes by month


def loan_changes(loans: DataFrame) -> DataFrame:
    """Each loan's opening and, if it has a return date, its closing: the loan as it stands then, ``changed_on``, ``month``."""
    opened = F.struct(F.col("loan_date").alias("changed_on"), F.lit(False).alias("closed"))
    closed = F.struct(F.col("return_date").alias("changed_on"), F.lit(True).alias("closed"))
    events = loans.withColumn("_event", F.explode(F.array(opened, closed))).where("_event.changed_on IS NOT NULL")
    return events.select(
        "id", "book_id", "reader_id", "loan_date", F.when(F.col("_event.closed"), F.col("return_date")).alias("return_date"),
        F.col("_event.closed").alias("is_returned"), "_event.changed_on", F.date_format("_event.changed_on", "yyyy-MM").alias("month"),
    )


def fold_changes(changes: DataFrame, as_of: str | dt.date, folded: DataFrame | None = None) -> DataFrame:
    """Each loan by its latest change up to ``as_of``, on top of what was ``folded`` before; keeps ``changed_on``.

    Of changes on one date, a closing is the later one.
    """
    columns = [*LOAN_COLUMNS, "changed_on"]
    counted = changes.where(F.col("changed_on") <= F.lit(as_of).cast("date")).select(*columns)
    if folded is not None:
        counted = counted.unionByName(folded.select(*columns))
    return ch.latest(counted, "id", "changed_on", "is_returned")


def run_fold_loan_changes(spark: SparkSession, root: str, as_of: str | dt.date = "2026-06-30") -> DataFrame:
    """Keep loans as monthly files of changes and fold them into the table as it stood on ``as_of``."""
    work = runtime.new_work_dir(spark, "loan_changes")
    changes = loan_changes(S.load(spark, root, "loans"))
    ch.write_changes(changes, f"{work}/changes", "month")
    stored = spark.read.schema(changes.schema).parquet(f"{work}/changes")
    return runtime.materialize(fold_changes(stored, as_of), f"{work}/loans").select(*LOAN_COLUMNS)


# ---------------------------------------------------------------------------------------------------------
# Debtors after returns


def return_loans_before(loans: DataFrame, lent_before: str | dt.date, as_of: str | dt.date) -> DataFrame:
    """``loans`` with every open one that began before ``lent_before`` returned on ``as_of``."""
    due = F.coalesce(~F.col("is_returned") & (F.col("loan_date") < F.lit(lent_before).cast("date")), F.lit(False))
    new = {"return_date": F.lit(as_of).cast("date"), "is_returned": F.lit(True)}
    return loans.select(*(F.when(due, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in loans.columns))


def debtors_after_returns(
    spark: SparkSession, store: str, lent_before: str | dt.date, as_of: str | dt.date, database: str = DATABASE
) -> DataFrame:
    """Return old loans in the published tables at ``store`` and tell which debtors the view still lists.

    The view is defined once and read by name before and after. One row per loan in the first reading: loan_id, email,
    book_title, days_borrowed up to ``as_of``, still_listed.
    """
    published.attach(spark, store, database)
    spark.sql(DEBTORS_VIEW.format(database=database))
    before = runtime.materialize(spark.table(f"{database}.active_debtors"), f"{store}/readings/before")
    published.publish(spark, store, {"loans": return_loans_before(published.read(spark, store, "loans"), lent_before, as_of)})
    published.attach(spark, store, database)
    after = runtime.materialize(spark.table(f"{database}.active_debtors").select("loan_id"), f"{store}/readings/after")
    return before.join(after.withColumn("_listed", F.lit(True)), "loan_id", "left").select(
        "loan_id", "email", "book_title", F.datediff(F.lit(as_of).cast("date"), "loan_date").alias("days_borrowed"),
        F.col("_listed").isNotNull().alias("still_listed"),
    )


def run_debtors_after_returns(
    spark: SparkSession, root: str, lent_before: str | dt.date = "2026-07-01", as_of: str | dt.date = "2026-12-31"
) -> DataFrame:
    """Publish the circulation tables to a new store, return old loans there, and compare the debtors before and after."""
    store = runtime.new_work_dir(spark, "circulation")
    published.publish(spark, store, S.circulation(spark, root))
    return debtors_after_returns(spark, store, lent_before, as_of)
