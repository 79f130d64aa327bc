-- book_delete calls: the first call for an existing copy without loans deletes it with its favorites.
WITH c AS (SELECT call_id, book_id FROM service_calls WHERE kind = 'book_delete'),
f AS (SELECT book_id, min(call_id) AS first_call FROM c GROUP BY book_id),
s AS (
  SELECT c.call_id, c.book_id,
         c.book_id IN (SELECT book_id FROM books) AS known,
         EXISTS (SELECT 1 FROM loans l WHERE l.book_id = c.book_id) AS lent,
         c.call_id = f.first_call AS first
  FROM c LEFT JOIN f ON c.book_id = f.book_id)
SELECT call_id, book_id, known AND NOT lent AND first AS deleted,
       CASE WHEN known AND NOT lent AND first THEN NULL WHEN known AND lent THEN 'has_loans' ELSE 'unknown_book' END AS reason,
       CASE WHEN known AND NOT lent AND first THEN (SELECT count(*) FROM favorites fa WHERE fa.book_id = s.book_id) ELSE 0 END::BIGINT AS favorites_removed
FROM s
