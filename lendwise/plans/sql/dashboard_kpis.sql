-- Headline dashboard counts at 2025-06-30 12:00.
SELECT
  (SELECT count(*) FROM users) AS total_users,
  (SELECT count(*) FROM users WHERE status = 'active') AS active_users,
  (SELECT count(*) FROM books) AS total_books,
  (SELECT count(*) FROM books WHERE status = 'borrowed') AS borrowed_books,
  (SELECT coalesce(sum(total_fee), 0) FROM (SELECT DISTINCT * FROM loans)
     WHERE return_date >= TIMESTAMP '2025-06-01 00:00:00')::DECIMAL(22,2) AS monthly_income
