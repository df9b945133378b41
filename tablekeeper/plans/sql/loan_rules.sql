-- One row per loan with its sorted broken rules.
WITH counted AS (SELECT id, COUNT(*) AS n FROM loans GROUP BY id),
flagged AS (
  SELECT l.id, list_sort(list_filter([
    CASE WHEN l.book_id IS NULL THEN 'not_null:book_id' END,
    CASE WHEN l.reader_id IS NULL THEN 'not_null:reader_id' END,
    CASE WHEN l.loan_date IS NULL THEN 'not_null:loan_date' END,
    CASE WHEN l.book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM circ_books b WHERE b.id = l.book_id) THEN 'reference:book_id' END,
    CASE WHEN l.reader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM circ_readers r WHERE r.id = l.reader_id) THEN 'reference:reader_id' END,
    CASE WHEN l.return_date < l.loan_date THEN 'check:return_date' END,
    CASE WHEN l.id IS NULL OR (SELECT n FROM counted c WHERE c.id = l.id) > 1 THEN 'key' END
  ], lambda x: x IS NOT NULL)) AS rules
  FROM loans l
)
SELECT id, rules, len(rules) = 0 AS accepted FROM flagged
