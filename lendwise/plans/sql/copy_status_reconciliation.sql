WITH ongoing AS (
    SELECT book_id, count(DISTINCT transaction_id) AS n FROM loans WHERE status = 'ongoing' GROUP BY book_id
), judged AS (
    SELECT b.book_id, b.isbn, b.status, coalesce(o.n, 0) AS ongoing_loans,
        lower(regexp_replace(b.status, '^\s+|\s+$', '', 'g')) AS word
    FROM books b LEFT JOIN ongoing o USING (book_id)
), corrected AS (
    SELECT book_id, isbn, status, ongoing_loans,
        CASE WHEN ongoing_loans > 0 THEN 'borrowed'
             WHEN word = 'borrowed' THEN 'available'
             WHEN word IN ('available', 'reserved', 'maintenance') THEN word
             ELSE status END AS correct_status
    FROM judged
)
SELECT * FROM corrected WHERE correct_status IS DISTINCT FROM status OR ongoing_loans > 1
