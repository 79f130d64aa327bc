-- Registration requests newest first, NULL creation time first.
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, request_id) AS rank,
       request_id, user_code, full_name, request_status, payment_status, created_at
FROM registrations
