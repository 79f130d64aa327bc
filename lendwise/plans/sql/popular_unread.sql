-- Per member, the ten most-lent existing copies the member never borrowed.
WITH cnt AS (
  SELECT book_id, count(*) AS loan_count FROM (SELECT DISTINCT * FROM loans)
  WHERE book_id IN (SELECT book_id FROM books) GROUP BY book_id),
e AS (SELECT DISTINCT user_id, book_id FROM loans)
SELECT u.user_id, row_number() OVER (PARTITION BY u.user_id ORDER BY c.loan_count DESC, c.book_id) AS rank,
       c.book_id, c.loan_count
FROM users u CROSS JOIN cnt c
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.user_id = u.user_id AND e.book_id = c.book_id)
QUALIFY rank <= 10
