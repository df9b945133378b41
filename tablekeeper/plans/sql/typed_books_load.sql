-- Typed load of lend_books: a title over 100 characters conforms only when the excess is all spaces.
SELECT book_id AS row_key,
       NOT coalesce(length(title) > 100 AND length(rtrim(title, ' ')) > 100, false) AS conforms,
       CASE WHEN coalesce(length(title) > 100 AND length(rtrim(title, ' ')) > 100, false) THEN 'title' END AS failed_column
FROM lend_books
