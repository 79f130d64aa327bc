-- Members newest first, NULL creation time first.
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, user_id) AS rank,
       user_id, user_code, full_name, status, created_at
FROM users
