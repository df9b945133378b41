"""Circulation jobs: open loans, returns, guarded deletes, validation and inserts with UUID-keyed tables.

Loans reference books (deletes restricted) and readers (deletes cascade). Returns and deletes take a table of
requests and produce the next snapshots plus one outcome per request.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekeeper import runtime
from tablekeeper.functions.text import full_name
from tablekeeper.operators import constraints as C
from tablekeeper.operators import inserts, keys, mutations
from tablekeeper.sources import specs
from tablekeeper.sources import tables as S

LOAN_COLUMNS = ("id", "book_id", "reader_id", "loan_date", "return_date", "is_returned")


def _date(value: str | dt.date) -> F.Column:
    return F.lit(value).cast(T.DateType())


def active_debtors(circulation: dict[str, DataFrame], as_of: str | dt.date, view: str | None = None) -> DataFrame:
    """Every open loan (flag false) with reader name, email, book title, loan date and days borrowed."""
    loans = circulation["loans"].where(F.col("is_returned") == F.lit(False))
    readers = circulation["circ_readers"].select(
        F.col("id").alias("reader_id"), full_name("first_name", "last_name").alias("reader_name"), "email"
    )
    books = circulation["circ_books"].select(F.col("id").alias("book_id"), F.col("title").alias("book_title"))
    out = (
        loans.join(readers, "reader_id")
        .join(books, "book_id")
        .select(
            F.col("id").alias("loan_id"),
            "reader_name",
            "email",
            "book_title",
            "loan_date",
            F.datediff(_date(as_of), F.col("loan_date")).cast(T.IntegerType()).alias("days_borrowed"),
        )
    )
    if view:
        out.createOrReplaceTempView(view)
    return out


def run_active_debtors(spark: SparkSession, root: str, as_of: str | dt.date = "2026-06-30") -> DataFrame:
    active_debtors(S.circulation(spark, root), as_of, view="active_debtors")
    return spark.table("active_debtors")


def reader_loans(loans: DataFrame, readers: DataFrame, reader_id: str | None = None) -> DataFrame:
    """All loans of one reader; without ``reader_id``, of the reader with the smallest id."""
    if reader_id is None:
        chosen = readers.agg(F.min("id").alias("_rid"))
    else:
        chosen = loans.sparkSession.createDataFrame([(reader_id,)], "_rid string")
    return loans.join(F.broadcast(chosen), F.col("reader_id") == F.col("_rid"), "left_semi").select(*LOAN_COLUMNS)


def run_reader_loans(spark: SparkSession, root: str) -> DataFrame:
    return reader_loans(S.load(spark, root, "loans"), S.load(spark, root, "circ_readers"))


# ---------------------------------------------------------------------------------------------------------
# Copies


def copy_shortages(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Per book that was ever lent: the most loans out on one day, the first such day, and the copies lacking then.

    A loan whose flag is false is out from its loan date on; any other until the day before its return date, or never
    without a later one. missing_copies is NULL for an unknown or negative number of copies. Loans become changes per
    book and day first, so a book's running count takes as many rows as it has days, however often it is lent.
    """
    still_out = F.coalesce(~F.col("is_returned"), F.lit(False))
    lent = loans.where(F.col("loan_date").isNotNull() & (still_out | (F.col("return_date") > F.col("loan_date"))))
    back = F.when(~still_out, F.struct(F.col("return_date").alias("day"), F.lit(-1).alias("change")))
    both = F.array_compact(F.array(F.struct(F.col("loan_date").alias("day"), F.lit(1).alias("change")), back))
    changes = lent.select("book_id", F.inline(both)).groupBy("book_id", "day").agg(F.sum("change").alias("change"))
    out = changes.withColumn("out", F.sum("change").over(Window.partitionBy("book_id").orderBy("day")))
    peaks = out.groupBy("book_id").agg(F.max("out").alias("peak_loans"), F.min_by("day", F.struct(-F.col("out"), "day")).alias("peak_date"))
    missing = F.when(F.col("total_copies") >= 0, F.greatest(F.col("peak_loans") - F.col("total_copies"), F.lit(0)))
    return books.select(F.col("id").alias("book_id"), "total_copies").join(peaks, "book_id").select(
        "book_id", "peak_loans", "peak_date", "total_copies", missing.alias("missing_copies")
    )


def run_copy_shortages(spark: SparkSession, root: str) -> DataFrame:
    return copy_shortages(S.load(spark, root, "loans"), S.load(spark, root, "circ_books"))


# ---------------------------------------------------------------------------------------------------------
# Returns


def return_loans(loans: DataFrame, requests: DataFrame, as_of: str | dt.date) -> tuple[DataFrame, DataFrame]:
    """Close open loans on request (seq, loan_id) as of ``as_of``.

    Outcomes: 'returned' for the first request of an open loan dated on or before ``as_of``;
    'return_before_loan' for requests of an open loan dated after it (it stays open); 'not_open' for an
    unknown, closed or NULL-flag loan and for repeats after a return. Returns (outcomes, next loans).
    """
    as_of_date = _date(as_of)
    status = loans.select(
        F.col("id").alias("loan_id"),
        "loan_date",
        F.col("is_returned").alias("_flag"),
    ).dropDuplicates(["loan_id"])
    joined = requests.select("seq", "loan_id").join(status, "loan_id", "left")
    open_loan = F.col("_flag") == F.lit(False)
    closable = open_loan & (as_of_date >= F.col("loan_date"))
    first_seq = (
        joined.where(F.coalesce(closable, F.lit(False)))
        .groupBy("loan_id")
        .agg(F.min("seq").alias("_first"))
    )
    outcomes = joined.join(first_seq, "loan_id", "left").select(
        "seq",
        "loan_id",
        F.when(F.coalesce(closable, F.lit(False)) & (F.col("seq") == F.col("_first")), F.lit("returned"))
        .when(F.coalesce(open_loan, F.lit(False)) & (as_of_date < F.col("loan_date")), F.lit("return_before_loan"))
        .otherwise(F.lit("not_open"))
        .alias("outcome"),
    )
    closed = first_seq.select(F.col("loan_id").alias("_closed"))
    nxt = (
        loans.join(closed, F.col("id") == F.col("_closed"), "left")
        .withColumn("_hit", F.col("_closed").isNotNull())
        .select(
            "id",
            "book_id",
            "reader_id",
            "loan_date",
            F.when(F.col("_hit"), as_of_date).otherwise(F.col("return_date")).alias("return_date"),
            F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("is_returned")).alias("is_returned"),
        )
    )
    return outcomes, nxt


def write_return_loans(outcomes: DataFrame, next_loans: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    spark = outcomes.sparkSession
    runtime.write_table(outcomes, f"{out_dir}/outcomes")
    runtime.write_table(next_loans, f"{out_dir}/loans")
    return spark.read.parquet(f"{out_dir}/outcomes"), spark.read.parquet(f"{out_dir}/loans")


# ---------------------------------------------------------------------------------------------------------
# Deletes


def guarded_book_delete(books: DataFrame, loans: DataFrame, book_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete books, refusing any out on loan ('active_loan') or with any loan at all ('loan_history').

    The open-loan check runs before the restrict check, as the delete trigger fires before the foreign key.
    Loans are never removed. Returns (outcomes (book_id, outcome), next books).
    """
    requested = book_ids.select("book_id").where(F.col("book_id").isNotNull()).distinct()
    per_book = loans.groupBy("book_id").agg(
        F.max(F.when(F.col("is_returned") == F.lit(False), F.lit(1)).otherwise(F.lit(0))).alias("_open")
    )
    outcomes = requested.join(per_book, "book_id", "left").select(
        "book_id",
        F.when(F.col("_open") == 1, F.lit("active_loan"))
        .when(F.col("_open").isNotNull(), F.lit("loan_history"))
        .otherwise(F.lit("deleted"))
        .alias("outcome"),
    )
    deleted = outcomes.where(F.col("outcome") == "deleted").select(F.col("book_id").alias("_gone"))
    nxt = books.join(deleted, F.col("id") == F.col("_gone"), "left_anti")
    return outcomes, nxt


def delete_books(
    books: DataFrame, loans: DataFrame, links: DataFrame, book_ids: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete books without loans and, by cascade, their author links; a book with any loan keeps its links.

    Returns (removed rows (table_name, book_id, author_id), outcomes, next books, next links). Repeated links are
    reported once.
    """
    outcomes, next_books = guarded_book_delete(books, loans, book_ids)
    deleted = outcomes.where(F.col("outcome") == "deleted")
    gone = books.select(F.col("id").alias("book_id")).join(deleted, "book_id", "left_semi").distinct()
    removed = gone.select(
        F.lit("circ_books").alias("table_name"), "book_id", F.lit(None).cast("string").alias("author_id")
    ).unionByName(
        links.join(gone, "book_id", "left_semi").distinct().select(
            F.lit("book_authors").alias("table_name"), "book_id", "author_id"
        )
    )
    return removed, outcomes, next_books, links.join(gone, "book_id", "left_anti")


def run_delete_unlent_books(spark: SparkSession, root: str) -> DataFrame:
    """Ask to delete every book, and write the next books and links and the refused books with their reason."""
    books, loans, links = (S.load(spark, root, t) for t in ("circ_books", "loans", "book_authors"))
    removed, outcomes, next_books, next_links = delete_books(books, loans, links, books.select(F.col("id").alias("book_id")))
    out = runtime.new_work_dir(spark, "delete_books")
    runtime.write_table(outcomes.where(F.col("outcome") != "deleted"), f"{out}/refused")
    runtime.write_table(next_books, f"{out}/circ_books")
    runtime.write_table(next_links, f"{out}/book_authors")
    return runtime.materialize(removed, f"{out}/removed")


def delete_readers(circulation: dict[str, DataFrame], reader_ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete readers with cascade to their loans (open ones too) and library cards, where that table exists.

    Returns (next tables, removed rows (table_name, row_id)).
    """
    tables = {k: v for k, v in circulation.items() if k in ("circ_readers", "loans", "library_cards", "circ_books")}
    nxt, removed, _ = mutations.delete_related(
        tables, "circ_readers", "id", reader_ids.select(F.col("reader_id").alias("id"))
    )
    return nxt, removed


def delete_authors(tables: dict[str, DataFrame], author_ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete authors and, by cascade, their book links; books stay.

    ``tables`` holds circ_authors and book_authors. Returns (next tables, removed rows as
    (table_name, book_id, author_id)).
    """
    wanted = author_ids.select(F.col("author_id").alias("_a")).where(F.col("_a").isNotNull()).distinct()
    authors, links = tables["circ_authors"], tables["book_authors"]
    gone_authors = authors.join(wanted, F.col("id") == F.col("_a"), "left_semi")
    gone_links = links.join(gone_authors.select(F.col("id").alias("_a")), F.col("author_id") == F.col("_a"), "left_semi")
    removed = gone_authors.select(
        F.lit("authors").alias("table_name"), F.lit(None).cast("string").alias("book_id"), F.col("id").alias("author_id")
    ).unionByName(gone_links.select(F.lit("book_authors").alias("table_name"), "book_id", "author_id"))
    nxt = dict(tables)
    nxt["circ_authors"] = authors.join(wanted, F.col("id") == F.col("_a"), "left_anti")
    nxt["book_authors"] = links.join(
        gone_authors.select(F.col("id").alias("_a")), F.col("author_id") == F.col("_a"), "left_anti"
    )
    return nxt, removed


def book_author_listing(books: DataFrame, authors: DataFrame, links: DataFrame) -> DataFrame:
    """Books resolved to their authors through the link table; one row per link with both ends present."""
    b = books.select(F.col("id").alias("book_id"), "title")
    a = authors.select(
        F.col("id").alias("author_id"), full_name("first_name", "last_name").alias("author_name")
    )
    return links.select("book_id", "author_id").join(b, "book_id").join(a, "author_id").select(
        "book_id", "title", "author_id", "author_name"
    )


# ---------------------------------------------------------------------------------------------------------
# Validation


def validate_loans(circulation: dict[str, DataFrame]) -> DataFrame:
    """One row per loan: id, sorted broken rules, accepted.

    Rules: not-null book, reader and loan date; references to books and readers; return not before loan;
    'key' for a NULL id or an id held by several rows.
    """
    loans = circulation["loans"]
    rules = specs.loan_rules()
    row = F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.row_rules()])
    book_keys = circulation["circ_books"].select(F.col("id").alias("_b")).distinct()
    reader_keys = circulation["circ_readers"].select(F.col("id").alias("_r")).distinct()
    counts = loans.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    joined = (
        loans.join(book_keys, F.col("book_id") == F.col("_b"), "left")
        .join(reader_keys, F.col("reader_id") == F.col("_r"), "left")
        .join(counts, "id", "left")
    )
    refs = F.array(
        F.when(F.col("book_id").isNotNull() & F.col("_b").isNull(), F.lit("reference:book_id")),
        F.when(F.col("reader_id").isNotNull() & F.col("_r").isNull(), F.lit("reference:reader_id")),
        F.when(F.col("id").isNull() | (F.col("_n") > 1), F.lit("key")),
    )
    all_rules = F.array_sort(F.array_compact(F.concat(row, refs)))
    return joined.select(*LOAN_COLUMNS, all_rules.alias("rules")).withColumn("accepted", F.size("rules") == 0)


def write_loan_validation(validated: DataFrame, out_dir: str) -> DataFrame:
    spark = validated.sparkSession
    stored = runtime.materialize(validated, f"{out_dir}/validation")
    runtime.write_table(stored.where("accepted").select(*LOAN_COLUMNS), f"{out_dir}/clean")
    runtime.write_table(stored.where("NOT accepted"), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/validation").select("id", "rules", "accepted")


def run_validate_loans(spark: SparkSession, root: str) -> DataFrame:
    return write_loan_validation(
        validate_loans(S.circulation(spark, root)), runtime.new_work_dir(spark, "validate_loans")
    )


def validate_circulation_catalog(circulation: dict[str, DataFrame], current_year: int) -> DataFrame:
    """(table_name, row_id, rule) for readers and books breaking required, unique, length or value rules."""
    parts = [C.violations(circulation, r) for r in specs.circulation_catalog_rules(current_year)]
    return parts[0].unionByName(parts[1]).select("table_name", F.col("row_key").alias("row_id"), "rule")


def run_validate_circulation_catalog(spark: SparkSession, root: str, current_year: int | None = None) -> DataFrame:
    from tablekeeper.plans.shop import write_validated_tables

    circulation = S.circulation(spark, root)
    found = validate_circulation_catalog(circulation, current_year or specs.current_year())
    stored = write_validated_tables(
        circulation,
        found.withColumnRenamed("row_id", "row_key"),
        {"circ_readers": "id", "circ_books": "id"},
        runtime.new_work_dir(spark, "validate_circulation_catalog"),
    )
    return stored.withColumnRenamed("row_key", "row_id")


def card_reader_pairing(cards: DataFrame, readers: DataFrame) -> DataFrame:
    """(card_id, rule) for cards without a reader, with an unknown reader, or sharing a reader or number."""
    rules = C.TableRules(
        "library_cards",
        "id",
        required=("reader_id", "card_number"),
        unique=("reader_id", "card_number"),
        references={"reader_id": ("circ_readers", "id")},
    )
    found = C.violations({"library_cards": cards, "circ_readers": readers}, rules)
    return found.select(F.col("row_key").alias("card_id"), "rule")


# ---------------------------------------------------------------------------------------------------------
# Inserts


def insert_loans(rows: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Complete inserted loan rows with their declared defaults (loan date ``as_of``, not returned)."""
    return mutations.with_defaults(rows, "loans", as_of=dt.date.fromisoformat(str(as_of)))


def assign_reader_keys(new_rows: DataFrame, existing: DataFrame, out_dir: str) -> DataFrame:
    """Give new reader rows fresh UUID keys, written out before any child can refer to them.

    Keys are random (``uuid()``), so they are fixed by writing the rows once; a key equal to an existing
    reader id or to another new key (vanishingly rare) is redrawn until none clashes.
    """
    spark = new_rows.sparkSession
    cols = ["first_name", "last_name", "email", "phone"]
    rows = keys.with_uuid(new_rows.select(*cols), "id").select("id", *cols)
    attempt = 0
    current = runtime.materialize(rows, f"{out_dir}/keyed_{attempt}")
    taken = existing.select(F.col("id").alias("_taken"))
    while True:
        seen = current.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
        bad = current.join(taken, F.col("id") == F.col("_taken"), "left_semi").select("id").unionByName(
            seen.where(F.col("_n") > 1).select("id")
        )
        if bad.isEmpty():
            break
        attempt += 1
        good = current.join(bad, "id", "left_anti")
        redo = keys.with_uuid(current.join(bad, "id", "left_semi").drop("id"), "id").select("id", *cols)
        current = runtime.materialize(good.unionByName(redo), f"{out_dir}/keyed_{attempt}")
    return current


def insert_readers(batch: DataFrame, out_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """Insert a batch of readers (with ``seq``) into a table unique on id and email, as one-by-one inserts.

    Writes the accepted readers as the next readers table and the refused rows with their reason.
    Returns (seq, id, outcome).
    """
    spark = batch.sparkSession
    complete = F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("email").isNotNull()
    decided = inserts.with_clashes(
        runtime.materialize(batch, f"{out_dir}/batch"), {"id": ["id"], "email": ["email"]}, "seq", f"{out_dir}/rounds",
        eligible=complete, existing=existing,
    )
    outcome = F.when(~complete, F.lit("not_null")).when(
        F.col("clash").isNotNull(), F.concat(F.lit("unique:"), F.col("clash"))
    ).otherwise(F.lit("inserted"))
    stored = runtime.materialize(decided.withColumn("outcome", outcome).drop("clash"), f"{out_dir}/outcomes")
    reader_cols = S.SCHEMAS["circ_readers"].fieldNames()
    accepted = stored.where(F.col("outcome") == "inserted").select(*reader_cols)
    nxt = accepted if existing is None else existing.select(*reader_cols).unionByName(accepted)
    runtime.write_table(nxt, f"{out_dir}/circ_readers")
    runtime.write_table(stored.where(F.col("outcome") != "inserted"), f"{out_dir}/rejected")
    return spark.read.parquet(f"{out_dir}/outcomes").select("seq", "id", "outcome")


def load_tables(raw: dict[str, DataFrame], current_year: int, out_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Insert the raw circulation tables into empty ones that enforce every declared rule, parents first.

    Rows enter in text order of their first column. Authors are taken to be stored already. Writes each loaded table
    to ``<out_dir>/tables`` and its refused rows, values unchanged, with their outcome to ``<out_dir>/refused``.
    Returns (one row per raw row: table_name, row_id, author_id, outcome; the loaded tables).
    """
    loaded: dict[str, DataFrame] = {}
    outcomes = []
    for rules in specs.circulation_table_rules(current_year):
        name = rules.table
        decided, inserted = inserts.insert_rows(raw[name], rules, f"{out_dir}/work/{name}", (rules.key,), loaded)
        loaded[name] = runtime.materialize(inserted, f"{out_dir}/tables/{name}")
        runtime.write_table(decided.where(F.col("outcome") != "inserted"), f"{out_dir}/refused/{name}")
        author = F.col("author_id") if name == "book_authors" else F.lit(None).cast("string")
        outcomes.append(decided.select(F.lit(name).alias("table_name"), F.col(rules.key).alias("row_id"), author.alias("author_id"), "outcome"))
    return reduce(DataFrame.unionByName, outcomes), loaded


def run_load_tables(spark: SparkSession, root: str, current_year: int = 2026) -> DataFrame:
    """Load the five raw circulation tables and tell what became of each row."""
    names = [rules.table for rules in specs.circulation_table_rules(current_year)]
    return load_tables(S.load_many(spark, root, names), current_year, runtime.new_work_dir(spark, "load_circulation"))[0]
