-- Stored comments per copy newest first, with the author's name.
WITH c AS (
  SELECT call_id,
         coalesce(coalesce(TRY_CAST(json_extract_string(body, '$.user_id') AS BIGINT),
                           CAST(trunc(TRY_CAST(json_extract_string(body, '$.user_id') AS DOUBLE)) AS BIGINT)), user_id) AS user_id,
         coalesce(coalesce(TRY_CAST(json_extract_string(body, '$.book_id') AS BIGINT),
                           CAST(trunc(TRY_CAST(json_extract_string(body, '$.book_id') AS DOUBLE)) AS BIGINT)), book_id) AS book_id,
         json_extract_string(body, '$.content') AS content,
         CAST(coalesce(coalesce(TRY_CAST(json_extract_string(body, '$.rating') AS BIGINT),
                                CAST(trunc(TRY_CAST(json_extract_string(body, '$.rating') AS DOUBLE)) AS BIGINT)), 5) AS INT) AS rating,
         received_at AS created_at
  FROM service_calls WHERE kind = 'comment'),
ok AS (
  SELECT * FROM c WHERE content IS NOT NULL
    AND user_id IN (SELECT user_id FROM users) AND book_id IN (SELECT book_id FROM books))
SELECT ok.call_id AS comment_id, ok.book_id, ok.user_id, ok.content, ok.rating, ok.created_at,
       coalesce(u.full_name, 'Unknown') AS user_name,
       row_number() OVER (PARTITION BY ok.book_id ORDER BY ok.created_at DESC, ok.call_id DESC) AS rank
FROM ok LEFT JOIN users u ON ok.user_id = u.user_id
