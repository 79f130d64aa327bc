-- card_lock calls: members holding a card are locked; others are refused.
SELECT c.call_id, c.user_id,
       u.user_id IS NOT NULL AND coalesce(u.nfc_tag_id, '') <> '' AS accepted,
       CASE WHEN u.user_id IS NULL THEN 'unknown_member' WHEN coalesce(u.nfc_tag_id, '') = '' THEN 'no_card' END AS reason
FROM service_calls c LEFT JOIN users u ON c.user_id = u.user_id
WHERE c.kind = 'card_lock'
