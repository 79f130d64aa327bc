WITH ordered AS (
    SELECT *, lag(received_at) OVER (PARTITION BY kind, user_id, book_id, request_id, body ORDER BY received_at, call_id) AS previous
    FROM service_calls
),
marked AS (
    SELECT *, previous IS NULL OR received_at > previous + INTERVAL 30 SECOND AS original FROM ordered
),
runs AS (
    SELECT *, sum(original::INT) OVER (PARTITION BY kind, user_id, book_id, request_id, body ORDER BY received_at, call_id) AS run
    FROM marked
)
SELECT max(call_id) FILTER (original) AS call_id, min(received_at) AS received_at, kind, count(*) - 1 AS retries
FROM runs
GROUP BY kind, user_id, book_id, request_id, body, run
