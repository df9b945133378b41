-- Required, unique, length and value rules of circulation readers and books (current year from the clock).
SELECT 'circ_readers' AS table_name, id AS row_id, 'not_null:first_name' AS rule FROM circ_readers WHERE first_name IS NULL
UNION ALL SELECT 'circ_readers', id, 'not_null:last_name' FROM circ_readers WHERE last_name IS NULL
UNION ALL SELECT 'circ_readers', id, 'not_null:email' FROM circ_readers WHERE email IS NULL
UNION ALL SELECT 'circ_readers', r.id, 'unique:email' FROM circ_readers r
  WHERE r.email IS NOT NULL AND EXISTS (SELECT 1 FROM circ_readers o WHERE o.email = r.email AND o.id < r.id)
UNION ALL SELECT 'circ_readers', id, 'length:first_name' FROM circ_readers WHERE length(rtrim(first_name, ' ')) > 100
UNION ALL SELECT 'circ_readers', id, 'length:last_name' FROM circ_readers WHERE length(rtrim(last_name, ' ')) > 100
UNION ALL SELECT 'circ_readers', id, 'length:email' FROM circ_readers WHERE length(rtrim(email, ' ')) > 150
UNION ALL SELECT 'circ_readers', id, 'length:phone' FROM circ_readers WHERE length(rtrim(phone, ' ')) > 20
UNION ALL SELECT 'circ_books', id, 'not_null:title' FROM circ_books WHERE title IS NULL
UNION ALL SELECT 'circ_books', id, 'not_null:isbn' FROM circ_books WHERE isbn IS NULL
UNION ALL SELECT 'circ_books', b.id, 'unique:isbn' FROM circ_books b
  WHERE b.isbn IS NOT NULL AND EXISTS (SELECT 1 FROM circ_books o WHERE o.isbn = b.isbn AND o.id < b.id)
UNION ALL SELECT 'circ_books', id, 'length:title' FROM circ_books WHERE length(rtrim(title, ' ')) > 255
UNION ALL SELECT 'circ_books', id, 'length:isbn' FROM circ_books WHERE length(rtrim(isbn, ' ')) > 20
UNION ALL SELECT 'circ_books', id, 'check:published_year' FROM circ_books
  WHERE published_year IS NOT NULL AND NOT (published_year BETWEEN 1 AND year(current_date))
UNION ALL SELECT 'circ_books', id, 'check:total_copies' FROM circ_books WHERE total_copies < 0
