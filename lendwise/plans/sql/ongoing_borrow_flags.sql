-- For each (member, ISBN) of a return request, whether it is on an ongoing loan of that member.
WITH p AS (SELECT DISTINCT user_id, unnest(isbns) AS isbn FROM return_requests),
h AS (SELECT DISTINCT l.user_id, b.isbn FROM loans l JOIN books b ON l.book_id = b.book_id WHERE l.status = 'ongoing')
SELECT p.user_id, p.isbn, h.isbn IS NOT NULL AS has_ongoing
FROM p LEFT JOIN h ON p.user_id = h.user_id AND p.isbn = h.isbn
