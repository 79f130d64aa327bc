-- borrow_request calls: accepted when the member exists and every listed ISBN has an available copy.
WITH c AS (
  SELECT call_id, coalesce(TRY_CAST(json_extract_string(body, '$.user_id') AS BIGINT), CAST(trunc(TRY_CAST(json_extract_string(body, '$.user_id') AS DOUBLE)) AS BIGINT)) AS user_id, CAST(json_extract(body, '$.isbns') AS VARCHAR[]) AS isbns
  FROM service_calls WHERE kind = 'borrow_request'),
h AS (SELECT DISTINCT NULL::BIGINT AS user_id, isbn FROM books WHERE status = 'available' AND isbn IS NOT NULL),
x AS (SELECT call_id, user_id, unnest(isbns) AS isbn, unnest(range(len(isbns))) AS pos FROM c),
f AS (
  SELECT call_id, arg_min(isbn, pos) AS failing_isbn FROM x
  WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.isbn = x.isbn) GROUP BY call_id)
SELECT c.call_id, c.user_id,
  CASE WHEN c.user_id IS NULL OR c.user_id NOT IN (SELECT user_id FROM users) THEN false
       WHEN f.failing_isbn IS NOT NULL THEN false ELSE true END AS accepted,
  CASE WHEN c.user_id IS NULL OR c.user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_member'
       WHEN f.failing_isbn IS NOT NULL THEN 'no_available_copy' END AS reason,
  CASE WHEN c.user_id IS NOT NULL AND c.user_id IN (SELECT user_id FROM users) THEN f.failing_isbn END AS failing_isbn, c.isbns
FROM c LEFT JOIN f ON c.call_id = f.call_id
