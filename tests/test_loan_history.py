"""Change files and published tables, against plain loops over the rows."""

import datetime as dt
import glob
import os

import pytest

from helpers import rows, table
from tablekeeper.plans import loan_history as history
from tablekeeper.sources import published
from tablekeeper.sources import tables as S

D = dt.date
AS_OF = D(2026, 6, 30)


def loans_on(day, loans):
    """Each loan known by ``day``, as its latest opening or closing left it."""
    out = []
    for key, book, reader, lent, returned, _ in loans:
        events = [(d, closed) for d, closed in ((lent, False), (returned, True)) if d is not None and d <= day]
        if events:
            closed = max(events)[1]
            out.append((key, book, reader, lent, returned if closed else None, closed))
    return out


MADE_UP = [("a", "b1", "r1", D(2026, 1, 5), D(2026, 2, 1), True), ("b", "b1", "r1", D(2026, 3, 5), D(2026, 3, 1), None),
           ("c", "b1", "r1", D(2026, 3, 5), D(2026, 3, 5), False), ("d", "b1", "r1", D(2026, 7, 5), D(2026, 2, 5), True),
           ("e", "b1", "r1", D(2026, 7, 5), None, None), ("f", "b1", "r1", D(2026, 6, 30), D(2026, 7, 1), True)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_loans(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    raw = [tuple(r) for r in S.load(spark, root, "loans").collect()]
    assert rows(history.run_fold_loan_changes(spark, root)) == rows(loans_on(AS_OF, raw))

    readers, books = ({r[0]: r for r in S.load(spark, root, t).collect()} for t in ("circ_readers", "circ_books"))
    want = [(k, readers[r].email, books[b].title, (D(2026, 12, 31) - lent).days, lent >= D(2026, 7, 1))
            for k, b, r, lent, _, flag in raw if flag is False and r in readers and b in books]
    assert want
    assert rows(history.run_debtors_after_returns(spark, root)) == rows(want)


def test_tables_are_published_together_or_not_at_all(spark, work_dir):
    one, two = (spark.createDataFrame([(n,)], "n int") for n in (1, 2))
    assert published.publish(spark, work_dir, {"a": one, "b": one}) == 1
    assert published.publish(spark, work_dir, {"a": two}) == 2
    assert [published.read(spark, work_dir, t).first().n for t in "ab"] == [2, 1]
    with pytest.raises(Exception, match="false"):
        published.publish(spark, work_dir, {"b": two, "a": two.selectExpr("n", "assert_true(false) AS broken")})
    assert [published.read(spark, work_dir, t).first().n for t in "ab"] == [2, 1]
