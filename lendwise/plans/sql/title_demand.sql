-- Copies, waiting request lines and the most loans under way at one moment, per ISBN.
WITH l AS (SELECT DISTINCT ON (transaction_id) * FROM loans),
s AS (
  SELECT b.isbn, l.borrow_date AS a, CASE WHEN l.status = 'ongoing' THEN TIMESTAMP '2025-06-30 12:00:00' ELSE l.return_date END AS z
  FROM l JOIN books b ON b.book_id = l.book_id WHERE b.isbn IS NOT NULL
),
v AS (SELECT * FROM s WHERE a < z),
m AS (SELECT isbn, moment, sum(d) AS d FROM (SELECT isbn, a AS moment, 1 AS d FROM v UNION ALL SELECT isbn, z, -1 FROM v) GROUP BY isbn, moment),
r AS (SELECT isbn, moment, sum(d) OVER (PARTITION BY isbn ORDER BY moment) AS n FROM m),
p AS (SELECT isbn, n, moment FROM r QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY n DESC, moment) = 1),
o AS (SELECT isbn, count(*) AS copies, count(*) FILTER (status = 'available') AS available_copies FROM books WHERE isbn IS NOT NULL GROUP BY isbn),
w AS (SELECT isbn, count(*) AS waiting FROM (SELECT unnest(isbns) AS isbn FROM borrow_requests WHERE status = 'pending') WHERE isbn IS NOT NULL GROUP BY isbn)
SELECT coalesce(o.isbn, w.isbn) AS isbn, coalesce(copies, 0) AS copies, coalesce(available_copies, 0) AS available_copies, coalesce(waiting, 0) AS waiting_lines,
       CAST(coalesce(p.n, 0) AS BIGINT) AS peak_loans, p.moment AS peak_at
FROM o FULL JOIN w ON w.isbn = o.isbn LEFT JOIN p ON p.isbn = coalesce(o.isbn, w.isbn)
