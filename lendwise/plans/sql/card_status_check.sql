-- Card state of each registrant code.
SELECT c.user_code,
       CASE WHEN u.user_id IS NULL THEN 'not_found' WHEN coalesce(u.nfc_tag_id, '') <> '' THEN 'active' ELSE 'pending_nfc' END AS card_status,
       u.user_id, u.full_name
FROM (SELECT DISTINCT user_code FROM registrations) c LEFT JOIN users u ON c.user_code = u.user_code
