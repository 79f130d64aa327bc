-- Borrow requests newest first with member names and one row per ISBN line.
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, request_id) AS rank FROM borrow_requests),
lines AS (
  SELECT rank, request_id, user_id, status, created_at,
         UNNEST(CASE WHEN len(isbns) = 0 THEN [NULL] ELSE range(1, len(isbns) + 1) END) AS line_no,
         UNNEST(CASE WHEN len(isbns) = 0 THEN [NULL] ELSE isbns END) AS isbn
  FROM r),
t AS (
  SELECT b.isbn, b.title FROM books b
  JOIN (SELECT isbn, min(book_id) AS m FROM books WHERE isbn IS NOT NULL GROUP BY isbn) g ON b.book_id = g.m)
SELECT l.rank, l.request_id, l.user_id, coalesce(u.full_name, 'Khách') AS member_name, l.status, l.created_at,
       l.line_no::INT AS line_no, l.isbn,
       CASE WHEN l.line_no IS NULL THEN NULL ELSE coalesce(t.title, 'Không rõ') END AS title
FROM lines l LEFT JOIN users u ON l.user_id = u.user_id LEFT JOIN t ON l.isbn = t.isbn
