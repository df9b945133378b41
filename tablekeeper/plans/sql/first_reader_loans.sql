-- Loans of the reader with the smallest id.
SELECT id, book_id, reader_id, loan_date, return_date, is_returned FROM loans
WHERE reader_id = (SELECT min(id) FROM circ_readers)
