"""Merging duplicate readers and books: nothing is lost, and a second run changes nothing."""

from helpers import rows, table

from tablekeeper.plans import duplicates
from tablekeeper.sources import published
from tablekeeper.sources import tables as S

TABLES = ("circ_readers", "circ_books", "library_cards", "book_authors", "loans")


def test_small_tables(spark, work_dir):
    raw = {
        "circ_readers": [("r2", "A", "B", "x@e", None), ("r1", "C", "D", "x@e", None), ("r3", "E", "F", None, None), ("r4", "G", "H", None, None), ("r5", "I", "J", "X@e", None)],
        "circ_books": [("b1", "T", "1", None, 1), ("b2", "T", "1", None, 1)],
        "library_cards": [("c1", "r1", "1", None), ("c2", "r2", "2", None), ("c3", None, "3", None)],
        "book_authors": [("b1", "a"), ("b2", "a"), ("b2", None), ("b2", None), ("b9", "a")],
        "loans": [("l1", "b2", "r2", None, None, False), ("l2", "b9", "r3", None, None, None)],
    }
    changes, after = duplicates.merge_duplicates({name: table(spark, name, raw[name]) for name in TABLES}, work_dir)
    assert rows(changes) == rows([
        ("circ_readers", "id", "r2", "r2", "r1"), ("circ_books", "id", "b2", "b2", "b1"), ("library_cards", "reader_id", "c2", "r2", "r1"),
        ("book_authors", "book_id", "a", "b2", "b1"), ("book_authors", "book_id", None, "b2", "b1"), ("book_authors", "book_id", None, "b2", "b1"),
        ("loans", "book_id", "l1", "b2", "b1"), ("loans", "reader_id", "l1", "r2", "r1"),
    ])
    assert rows(after["circ_readers"].select("id")) == [("r1",), ("r3",), ("r4",), ("r5",)]
    assert rows(after["library_cards"].select("id", "reader_id")) == rows([("c1", "r1"), ("c2", "r1"), ("c3", None)])
    assert rows(after["book_authors"]) == rows([("b1", "a"), ("b1", None), ("b9", "a")])
    assert rows(after["loans"].select("id", "book_id", "reader_id")) == [("l1", "b1", "r1"), ("l2", "b9", "r3")]


def test_published_tables_have_nothing_left_to_merge(spark, data_dir, work_dir):
    before = S.load_many(spark, f"{data_dir}/sf0.01", list(TABLES))
    changes, after = duplicates.merge_duplicates(before, f"{work_dir}/first")
    assert changes.count() > 0
    published.publish(spark, f"{work_dir}/store", after)
    after = {name: published.read(spark, f"{work_dir}/store", name) for name in TABLES}
    again, same = duplicates.merge_duplicates(after, f"{work_dir}/second")
    assert again.isEmpty()
    for name in TABLES:
        assert rows(same[name]) == rows(after[name])
    for name in ("library_cards", "loans"):
        assert after[name].count() == before[name].count()
