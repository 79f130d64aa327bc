-- Card scans resolved to the member holding the serial.
SELECT s.call_id, s.nfc_serial, u.user_id IS NOT NULL AS resolved, u.user_id, u.user_code, u.full_name, u.status
FROM (SELECT call_id, json_extract_string(body, '$.nfc_serial') AS nfc_serial FROM service_calls WHERE kind = 'card_scan') s
LEFT JOIN users u ON u.nfc_tag_id = s.nfc_serial
