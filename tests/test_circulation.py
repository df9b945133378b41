import datetime as dt

from helpers import duck, rows, table

from tablekeeper.operators import mutations
from tablekeeper.plans import circulation as circ
from tablekeeper.plans.sql import reference_sql

D = dt.date
AS_OF = D(2026, 6, 30)


def circulation_tables(spark):
    """Three readers, three books and their loans (made-up names and ids)."""
    readers = table(spark, "circ_readers", [
        ("r1", "Ann", "Lee", "ann@x", None), ("r2", "Bo", None, "bo@x", "+380 1"), ("r3", "Cy", "Dee", "ann@x", None)])
    books = table(spark, "circ_books", [
        ("b1", "Title One", "9780000000001", 2000, 1), ("b2", "Title Two", "9780000000002", None, 0),
        ("b3", "Title Three", "9780000000001", 2999, -1)])
    loans = table(spark, "loans", [
        ("l1", "b1", "r1", D(2026, 6, 1), None, False),
        ("l2", "b1", "r3", D(2026, 7, 1), None, False),           # dated after as_of
        ("l3", "b2", "r1", D(2026, 1, 1), D(2026, 1, 5), True),
        ("l4", "b2", "r2", D(2026, 2, 1), None, None),            # NULL flag
        ("l5", "b9", "r1", D(2026, 3, 1), D(2026, 2, 1), False),  # orphan book, return before loan
    ])
    return {"circ_readers": readers, "circ_books": books, "loans": loans}


def test_active_debtors(spark):
    t = circulation_tables(spark)
    got = rows(circ.active_debtors(t, AS_OF, view="debtors_view"))
    assert got == [("l1", "Ann Lee", "ann@x", "Title One", D(2026, 6, 1), 29),
                   ("l2", "Cy Dee", "ann@x", "Title One", D(2026, 7, 1), -1)]
    assert spark.table("debtors_view").count() == 2


def test_reader_loans_of_smallest_reader(spark):
    t = circulation_tables(spark)
    got = rows(circ.reader_loans(t["loans"], t["circ_readers"]))
    assert [r[0] for r in got] == ["l1", "l3", "l5"]


def test_return_loans_outcomes(spark):
    t = circulation_tables(spark)
    requests = spark.createDataFrame(
        [(1, "l1"), (2, "l1"), (3, "l2"), (4, "l3"), (5, "l4"), (6, "nope"), (7, "l2")], "seq long, loan_id string")
    outcomes, nxt = circ.return_loans(t["loans"], requests, AS_OF)
    assert rows(outcomes) == [(1, "l1", "returned"), (2, "l1", "not_open"), (3, "l2", "return_before_loan"),
                              (4, "l3", "not_open"), (5, "l4", "not_open"), (6, "nope", "not_open"),
                              (7, "l2", "return_before_loan")]
    closed = {r.id: (r.return_date, r.is_returned) for r in nxt.collect()}
    assert closed["l1"] == (AS_OF, True) and closed["l2"] == (None, False) and closed["l4"] == (None, None)


def test_guarded_book_delete(spark):
    t = circulation_tables(spark)
    outcomes, nxt = circ.guarded_book_delete(t["circ_books"], t["loans"], t["circ_books"].select(
        t["circ_books"].id.alias("book_id")))
    assert rows(outcomes) == [("b1", "active_loan"), ("b2", "loan_history"), ("b3", "deleted")]
    assert sorted(r.id for r in nxt.collect()) == ["b1", "b2"]


def test_delete_readers_cascades_to_loans_and_cards(spark):
    t = circulation_tables(spark)
    t["library_cards"] = table(spark, "library_cards", [("c1", "r1", "0001", D(2020, 1, 1)),
                                                         ("c2", "r2", "0002", D(2020, 1, 1))])
    ids = spark.createDataFrame([("r1",), ("zz",)], "reader_id string")
    nxt, removed = circ.delete_readers(t, ids)
    assert rows(removed) == [("circ_readers", "r1"), ("library_cards", "c1"), ("loans", "l1"), ("loans", "l3"),
                             ("loans", "l5")]
    assert nxt["circ_books"].count() == 3 and nxt["loans"].count() == 2


def test_validate_loans(spark):
    t = circulation_tables(spark)
    t["loans"] = t["loans"].unionByName(table(spark, "loans", [("l1", None, "r9", None, None, False)]))
    got = {(r.id, tuple(r.rules)) for r in circ.validate_loans(t).collect()}
    assert ("l5", ("check:return_date", "key", "reference:book_id")) not in got
    assert ("l5", ("check:return_date", "reference:book_id")) in got
    assert ("l1", ("key", "not_null:book_id", "not_null:loan_date", "reference:reader_id")) in got
    assert ("l4", ()) in got
    assert rows(circ.validate_loans(t).select("id", "rules", "accepted")) == duck(reference_sql("loan_rules"), t)


def test_validate_circulation_catalog(spark):
    t = circulation_tables(spark)
    got = rows(circ.validate_circulation_catalog(t, 2026))
    assert got == [("circ_books", "b3", "check:published_year"), ("circ_books", "b3", "check:total_copies"),
                   ("circ_books", "b3", "unique:isbn"), ("circ_readers", "r2", "not_null:last_name"),
                   ("circ_readers", "r3", "unique:email")]


def test_card_reader_pairing(spark):
    readers = spark.createDataFrame([("r1",), ("r2",)], "id string")
    cards = table(spark, "library_cards", [("c1", "r1", "1", D(2020, 1, 1)), ("c2", "r1", "2", D(2020, 1, 1)),
                                            ("c3", "r9", "2", D(2020, 1, 1)), ("c4", None, None, D(2020, 1, 1))])
    got = rows(circ.card_reader_pairing(cards, readers))
    assert got == [("c2", "unique:reader_id"), ("c3", "reference:reader_id"), ("c3", "unique:card_number"),
                   ("c4", "not_null:card_number"), ("c4", "not_null:reader_id")]


def test_insert_defaults_keep_explicit_nulls(spark):
    rows_in = spark.createDataFrame([("n1", "b1", "r1")], "id string, book_id string, reader_id string")
    got = circ.insert_loans(rows_in, AS_OF).collect()[0]
    assert (got.loan_date, got.return_date, got.is_returned) == (AS_OF, None, False)
    from tablekeeper.operators.mutations import with_defaults
    books = spark.createDataFrame([("x", "T", "1", None, None)],
                                  "id string, title string, isbn string, published_year int, total_copies int")
    assert with_defaults(books, "circ_books").first().total_copies is None
    assert with_defaults(books.drop("total_copies"), "circ_books").first().total_copies == 1


def test_insert_unique_readers_chain(spark, work_dir):
    batch = spark.createDataFrame([
        (1, "a", "F", "L", "e1", None), (2, "b", "F", "L", "e1", None),   # email clash with 1
        (3, "b", "F", "L", "e2", None),                                    # id of refused 2 is free: accepted
        (4, "c", None, "L", "e3", None),                                   # missing first name
        (5, "a", "F", "L", "e4", None),                                    # id clash with 1
        (6, "d", "F", "L", "e3", None),                                    # refused 4 blocks nothing
    ], "seq long, id string, first_name string, last_name string, email string, phone string")
    got = rows(circ.insert_readers(batch, work_dir))
    assert got == [(1, "a", "inserted"), (2, "b", "unique:email"), (3, "b", "inserted"), (4, "c", "not_null"),
                   (5, "a", "unique:id"), (6, "d", "inserted")]


def test_assign_reader_keys(spark, work_dir):
    t = circulation_tables(spark)
    keyed = circ.assign_reader_keys(t["circ_readers"].drop("id"), t["circ_readers"], work_dir)
    ids = [r.id for r in keyed.collect()]
    assert len(ids) == len(set(ids)) == 3
    assert all(len(i) == 36 and i == i.lower() for i in ids)


def test_book_author_listing_and_delete(spark):
    books = spark.createDataFrame([("b1", "T1"), ("b2", "T2")], "id string, title string")
    authors = spark.createDataFrame([("a1", "Ann", "Lee"), ("a2", "Bo", None)], "id string, first_name string, last_name string")
    links = spark.createDataFrame([("b1", "a1"), ("b1", "a2"), ("b2", "a1"), ("b3", "a1")], "book_id string, author_id string")
    assert rows(circ.book_author_listing(books, authors, links)) == [
        ("b1", "T1", "a1", "Ann Lee"), ("b1", "T1", "a2", None), ("b2", "T2", "a1", "Ann Lee")]
    nxt, removed = circ.delete_authors({"circ_authors": authors, "book_authors": links},
                                       spark.createDataFrame([("a1",), ("zz",)], "author_id string"))
    assert rows(removed) == [("authors", None, "a1"), ("book_authors", "b1", "a1"), ("book_authors", "b2", "a1"),
                             ("book_authors", "b3", "a1")]
    assert nxt["book_authors"].count() == 1


def test_deleting_an_author_keeps_links_of_co_authors(spark):
    links = spark.createDataFrame([("b1", "a1"), ("b1", "a2"), ("b2", "a1")], "book_id string, author_id string")
    authors = spark.createDataFrame([("a1",), ("a2",)], "id string")
    keys = spark.createDataFrame([("a1",)], "id string")
    left, removed, _ = mutations.delete_related({"circ_authors": authors, "book_authors": links}, "circ_authors", "id", keys)
    assert rows(left["book_authors"]) == [("b1", "a2")]
    assert removed.count() == 3


def test_deleting_books_takes_their_links_only(spark):
    t = circulation_tables(spark)
    links = table(spark, "book_authors", [
        ("b1", "a1"), ("b3", "a1"), ("b3", "a1"), ("b3", None), ("b8", "a1")])  # b8 is no book
    removed, outcomes, books, kept = circ.delete_books(
        t["circ_books"], t["loans"], links, t["circ_books"].selectExpr("id AS book_id"))
    assert rows(removed) == rows([("circ_books", "b3", None), ("book_authors", "b3", "a1"), ("book_authors", "b3", None)])
    assert rows(outcomes) == [("b1", "active_loan"), ("b2", "loan_history"), ("b3", "deleted")]
    assert [r[0] for r in rows(books)] == ["b1", "b2"]
    assert rows(kept) == [("b1", "a1"), ("b8", "a1")]
