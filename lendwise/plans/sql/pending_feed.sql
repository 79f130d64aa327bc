-- Pending borrow, return and registration requests, newest first, NULL time last.
WITH e AS (
  SELECT 'borrow_' || request_id AS id, 'NEW_BORROW_REQUEST' AS type,
         'Member ' || user_id || ' asked to borrow ' || len(isbns) || ' title(s)' AS message, created_at AS event_time
  FROM borrow_requests WHERE status = 'pending'
  UNION ALL
  SELECT 'return_' || request_id, 'NEW_RETURN_REQUEST',
         'Member ' || user_id || ' asked to return ' || len(isbns) || ' title(s)', created_at
  FROM return_requests WHERE status = 'pending'
  UNION ALL
  SELECT 'reg_' || request_id, 'NEW_REGISTRATION_REQUEST', 'New registration from ' || coalesce(full_name, ''), created_at
  FROM registrations WHERE request_status = 'pending')
SELECT row_number() OVER (ORDER BY event_time DESC NULLS LAST, id) AS rank, id, type, message, false AS is_read, event_time
FROM e
