-- Loans started per day since 2025-06-23 12:00.
SELECT CAST(borrow_date AS DATE) AS borrow_day, count(*) AS borrows
FROM (SELECT DISTINCT * FROM loans) WHERE borrow_date >= TIMESTAMP '2025-06-23 12:00:00'
GROUP BY 1 ORDER BY 1
