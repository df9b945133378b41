-- Ids replaced when readers with one email, and books with one ISBN, are merged into the row of smallest id.
WITH readers AS (
  SELECT id AS old_id, min(id) OVER (PARTITION BY email) AS new_id FROM circ_readers WHERE email IS NOT NULL
  QUALIFY old_id <> new_id
), books AS (
  SELECT id AS old_id, min(id) OVER (PARTITION BY isbn) AS new_id FROM circ_books WHERE isbn IS NOT NULL
  QUALIFY old_id <> new_id
)
SELECT 'circ_readers' AS table_name, 'id' AS column_name, old_id AS row_id, old_id, new_id FROM readers
UNION ALL SELECT 'circ_books', 'id', old_id, old_id, new_id FROM books
UNION ALL SELECT 'library_cards', 'reader_id', id, old_id, new_id FROM library_cards JOIN readers ON reader_id = old_id
UNION ALL SELECT 'loans', 'reader_id', id, old_id, new_id FROM loans JOIN readers ON reader_id = old_id
UNION ALL SELECT 'loans', 'book_id', id, old_id, new_id FROM loans JOIN books ON book_id = old_id
UNION ALL SELECT 'book_authors', 'book_id', author_id, old_id, new_id FROM book_authors JOIN books ON book_id = old_id
