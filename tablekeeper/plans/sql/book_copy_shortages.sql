-- Per book, the most loans out on one day, the first such day, and how many copies were lacking then.
-- A peak is always reached on a day on which a loan begins.
WITH lent AS (
  SELECT book_id, loan_date AS first_day, CASE WHEN is_returned = false THEN DATE '9999-12-31' ELSE return_date - 1 END AS last_day
  FROM loans WHERE is_returned = false OR return_date > loan_date
), counted AS (
  SELECT b.book_id, b.first_day AS day, count(*) AS n
  FROM (SELECT DISTINCT book_id, first_day FROM lent) b
  JOIN lent l ON l.book_id = b.book_id AND b.first_day BETWEEN l.first_day AND l.last_day
  GROUP BY b.book_id, b.first_day
)
SELECT id AS book_id, n AS peak_loans, day AS peak_date, total_copies,
       CASE WHEN total_copies >= 0 THEN greatest(n - total_copies, 0) END AS missing_copies
FROM counted JOIN circ_books ON id = counted.book_id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, day) = 1
