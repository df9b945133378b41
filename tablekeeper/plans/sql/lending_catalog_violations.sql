-- Over-long text (after trailing spaces) and orphan references in the lending catalog.
SELECT 'lend_books' AS table_name, book_id AS row_key, 'length:title' AS rule FROM lend_books WHERE length(rtrim(title, ' ')) > 100
UNION ALL SELECT 'lend_books', book_id, 'reference:author_id' FROM lend_books b
  WHERE author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lend_authors a WHERE a.author_id = b.author_id)
UNION ALL SELECT 'lend_books', book_id, 'reference:category_id' FROM lend_books b
  WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lend_categories c WHERE c.category_id = b.category_id)
UNION ALL SELECT 'lend_authors', author_id, 'length:full_name' FROM lend_authors WHERE length(rtrim(full_name, ' ')) > 100
UNION ALL SELECT 'lend_authors', author_id, 'length:country' FROM lend_authors WHERE length(rtrim(country, ' ')) > 10
UNION ALL SELECT 'lend_categories', category_id, 'length:category_name' FROM lend_categories WHERE length(rtrim(category_name, ' ')) > 50
UNION ALL SELECT 'lend_readers', reader_id, 'length:full_name' FROM lend_readers WHERE length(rtrim(full_name, ' ')) > 100
UNION ALL SELECT 'lend_readers', reader_id, 'length:email' FROM lend_readers WHERE length(rtrim(email, ' ')) > 100
