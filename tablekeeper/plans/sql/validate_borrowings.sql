-- One row per distinct borrowing: copies loaded, sorted orphan rules, accepted.
WITH once AS (
  SELECT borrow_id, any_value(book_id) AS book_id, any_value(reader_id) AS reader_id, COUNT(*) AS copies
  FROM borrowings GROUP BY borrow_id
), flagged AS (
  SELECT o.borrow_id, o.copies,
         list_sort(list_filter([
           CASE WHEN o.book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lend_books b WHERE b.book_id = o.book_id)
                THEN 'orphan_book' END,
           CASE WHEN o.reader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lend_readers r WHERE r.reader_id = o.reader_id)
                THEN 'orphan_reader' END], lambda x: x IS NOT NULL)) AS rules
  FROM once o
)
SELECT borrow_id, CAST(copies AS BIGINT) AS copies, rules, len(rules) = 0 AS accepted FROM flagged
