WITH judged AS (
    SELECT tag_id, nfc_serial, status,
        (SELECT count(*) FROM users u WHERE u.nfc_tag_id = c.nfc_serial) AS holders,
        lower(trim(status, E' \t\n\r\f\v')) AS word
    FROM nfc_inventory c
),
corrected AS (
    SELECT *, CASE WHEN holders > 0 THEN 'assigned' WHEN word IN ('available', 'assigned') THEN word ELSE status END AS correct_status
    FROM judged
)
SELECT tag_id, nfc_serial, status, holders, correct_status
FROM corrected
WHERE correct_status IS DISTINCT FROM status OR holders > 1 OR (holders = 0 AND correct_status = 'assigned')
