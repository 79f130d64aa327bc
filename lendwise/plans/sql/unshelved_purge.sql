-- Copies without a shelf: deleted unless some loan names them.
SELECT b.book_id,
       NOT EXISTS (SELECT 1 FROM loans l WHERE l.book_id = b.book_id) AS deleted,
       CASE WHEN EXISTS (SELECT 1 FROM loans l WHERE l.book_id = b.book_id) THEN 'has_loans' END AS reason
FROM books b WHERE b.location_id IS NULL
