-- Most borrowed copies of the week before 2025-06-30 12:00, all-time counts when the week is empty.
WITH l AS (SELECT DISTINCT * FROM loans),
c AS (
  SELECT book_id, count(*) AS all_time,
         count(*) FILTER (WHERE borrow_date >= TIMESTAMP '2025-06-23 12:00:00') AS recent
  FROM l GROUP BY book_id),
m AS (SELECT max(recent) > 0 AS use_recent FROM c),
s AS (SELECT book_id, CASE WHEN m.use_recent THEN recent ELSE all_time END AS borrow_count FROM c, m),
t AS (SELECT book_id, borrow_count, row_number() OVER (ORDER BY borrow_count DESC, book_id) AS rank
      FROM s WHERE borrow_count > 0 QUALIFY rank <= 10)
SELECT t.rank, t.book_id, t.borrow_count, b.title FROM t JOIN books b USING (book_id)
