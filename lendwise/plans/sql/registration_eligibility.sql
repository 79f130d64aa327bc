-- Whether each sign-up code in the call log may start a registration.
WITH c AS (
  SELECT DISTINCT json_extract_string(body, '$.user_code') AS user_code FROM service_calls WHERE kind = 'registration'),
o AS (
  SELECT c.user_code,
    CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.user_code = c.user_code) THEN 'member'
         WHEN EXISTS (SELECT 1 FROM registrations r WHERE r.user_code = c.user_code AND r.request_status = 'pending') THEN 'pending'
         WHEN EXISTS (SELECT 1 FROM registrations r WHERE r.user_code = c.user_code AND r.request_status = 'approved') THEN 'approved'
         ELSE 'eligible' END AS outcome
  FROM c WHERE c.user_code IS NOT NULL)
SELECT o.user_code, o.outcome,
  CASE WHEN o.outcome = 'eligible' THEN (
    SELECT min(r.request_id) FROM registrations r WHERE r.user_code = o.user_code
      AND r.request_status IS DISTINCT FROM 'pending' AND r.request_status IS DISTINCT FROM 'approved') END AS removed_request_id
FROM o
