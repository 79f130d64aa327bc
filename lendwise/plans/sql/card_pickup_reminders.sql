-- Members waiting for a card who have an email address.
SELECT user_id, user_code, full_name, email FROM users WHERE status = 'pending_nfc' AND coalesce(email, '') <> ''
