"""Batch inserts and catalog deletes against plain loops that take one row at a time."""

import datetime as dt
import os
import random

import pytest

from helpers import rows, table

from tablekeeper.operators import inserts
from tablekeeper.plans import circulation
from tablekeeper.sources import specs
from tablekeeper.sources import tables as S

D = dt.date
LIMITS = {"circ_readers": [None, 100, 100, 150, 20], "circ_books": [None, 255, 20, None, None],
          "library_cards": [None, None, 20, None], "book_authors": [None, None], "loans": [None] * 6}
NULLABLE = {"circ_readers": {4}, "circ_books": {3, 4}, "library_cards": set(), "book_authors": set(), "loans": {4, 5}}
UNIQUE = {"circ_readers": [(0,), (3,)], "circ_books": [(0,), (2,)], "library_cards": [(0,), (2,), (1,)],
          "book_authors": [(0, 1)], "loans": [(0,)]}
REFERS = {"library_cards": {1: "circ_readers"}, "book_authors": {0: "circ_books"}, "loans": {1: "circ_books", 2: "circ_readers"}}


def checks_hold(name, row):
    if name == "circ_books":
        return (row[3] is None or 1 <= row[3] <= 2026) and (row[4] is None or row[4] >= 0)
    return name != "loans" or row[4] is None or row[3] is None or row[4] >= row[3]


def load_one_by_one(raw):
    """(table, first column, author, outcome) of inserting every row in turn, and the ids loaded."""
    out, ids = [], {}
    for name in ("circ_readers", "circ_books", "library_cards", "book_authors", "loans"):
        ids[name], taken = set(), [set() for _ in UNIQUE[name]]
        for row in sorted(raw[name], key=lambda r: (r[0] is not None, r[0] or "")):
            cut = [v[:n] if n and v is not None else v for v, n in zip(row, LIMITS[name], strict=True)]
            held = [tuple(cut[c] for c in key) for key in UNIQUE[name]]
            if any(n and v is not None and len(v.rstrip(" ")) > n for v, n in zip(row, LIMITS[name], strict=True)):
                outcome = "length"
            elif any(v is None and c not in NULLABLE[name] for c, v in enumerate(row)):
                outcome = "not_null"
            elif not checks_hold(name, row):
                outcome = "check"
            elif any(value in seen for value, seen in zip(held, taken, strict=True)):
                outcome = "unique"
            elif any(row[c] not in ids[parent] for c, parent in REFERS.get(name, {}).items()):
                outcome = "reference"
            else:
                outcome = "inserted"
                ids[name].add(row[0])
                for value, seen in zip(held, taken, strict=True):
                    seen.add(value)
            out.append((name, row[0], row[1] if name == "book_authors" else None, outcome))
    return out, ids


def made_up_tables():
    """Rows drawn from few values, so that they clash in chains, and refused parents have children."""
    rng = random.Random(11)
    pick = lambda *values: rng.choice(values)
    readers = [(f"r{n:02}", "A", pick("B", "B", None), f"mail{rng.randrange(25)}", pick(None, "1" * 20 + "  ", "1" * 21)) for n in range(40)]
    books = [(f"b{n:02}", pick("T", "T" * 256, "T"), f"isbn{rng.randrange(30)}", pick(None, 0, 2000, 2027), pick(None, 1, -1, 2)) for n in range(40)]
    cards = [(f"c{n:02}", f"r{rng.randrange(45):02}", pick(None, *(f"n{k}" for k in range(30))), D(2026, 1, 1)) for n in range(60)]
    cards.append(("c99", "r03", "n1" + " " * 30, D(2026, 1, 1)))
    links = [(f"b{rng.randrange(42):02}", pick(None, "a1", "a2", "a3")) for _ in range(80)]
    loans = [(f"l{n:02}", f"b{rng.randrange(42):02}", f"r{rng.randrange(42):02}", D(2026, 1, 5), pick(None, D(2026, 1, 1), D(2026, 1, 9)), None)
             for n in range(80)]
    return {"circ_readers": readers, "circ_books": books, "library_cards": cards, "book_authors": links, "loans": loans}


def check_load(spark, raw, frames, work_dir):
    want, ids = load_one_by_one(raw)
    got, loaded = circulation.load_tables(frames, 2026, work_dir)
    assert rows(got) == rows(want)
    for name, df in loaded.items():
        assert {r[0] for r in df.collect()} == ids[name]
        refused = spark.read.parquet(f"{work_dir}/refused/{name}")
        assert refused.count() + df.count() == len(raw[name])
    return got


def test_loading_equals_inserting_one_by_one(spark, work_dir):
    raw = made_up_tables()
    got = check_load(spark, raw, {name: table(spark, name, r) for name, r in raw.items()}, work_dir)
    assert {r.outcome for r in got.collect()} == {"length", "not_null", "check", "unique", "reference", "inserted"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_loading_stored_tables(spark, data_dir, work_dir, scale):
    frames = S.load_many(spark, os.path.join(data_dir, scale), [r.table for r in specs.circulation_table_rules(2026)])
    check_load(spark, {name: [tuple(r) for r in df.collect()] for name, df in frames.items()}, frames, work_dir)


def test_loading_empty_tables(spark, work_dir):
    names = [r.table for r in specs.circulation_table_rules(2026)]
    assert circulation.load_tables({n: S.empty(spark, n) for n in names}, 2026, work_dir)[0].count() == 0


def test_one_key_is_decided_without_writing(spark, work_dir):
    batch = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "b")], "seq long, id string")
    got = inserts.with_clashes(batch, {"id": ["id"]}, "seq", f"{work_dir}/rounds")
    assert {r.seq: r.clash for r in got.collect()} == {1: None, 2: "id", 3: None, 4: None, 5: None}
    assert not os.path.exists(f"{work_dir}/rounds")


def test_first_named_key_is_the_reason(spark, work_dir):
    batch = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, "b", "y"), (4, "a", "y"), (5, "b", None)], "seq long, id string, email string")
    got = inserts.with_clashes(batch, {"id": ["id"], "email": ["email"]}, "seq", work_dir)
    assert [r[3] for r in rows(got)] == [None, "email", None, "id", "id"]
    held = spark.createDataFrame([("a", "z")], "id string, email string")
    got = inserts.with_clashes(batch, {"id": ["id"], "email": ["email"]}, "seq", f"{work_dir}/held", existing=held)
    assert [r[3] for r in rows(got)] == ["id", None, "id", "id", "id"]


def clear_one_by_one(t, since):
    left = {"borrowings": [b for b in t["borrowings"] if b[3] is None or b[3] >= since]}
    out = []
    for name, refs in (("lend_readers", [("borrowings", 2)]), ("lend_books", [("borrowings", 1)]),
                       ("lend_authors", [("lend_books", 2)]), ("lend_categories", [("lend_books", 3)])):
        named = {r[c] for child, c in refs for r in left[child]}
        left[name] = [r for r in t[name] if r[0] in named]
        out += [(name, r[0], "referenced" if r[0] in named else "deleted") for r in t[name]]
    return out, left
