-- Notifications after read-one and read-all calls naming known notifications and members.
WITH ids AS (SELECT DISTINCT coalesce(TRY_CAST(json_extract_string(body, '$.notification_id') AS BIGINT), CAST(trunc(TRY_CAST(json_extract_string(body, '$.notification_id') AS DOUBLE)) AS BIGINT)) AS nid FROM service_calls WHERE kind = 'notification_read'),
us AS (SELECT DISTINCT coalesce(coalesce(TRY_CAST(json_extract_string(body, '$.user_id') AS BIGINT), CAST(trunc(TRY_CAST(json_extract_string(body, '$.user_id') AS DOUBLE)) AS BIGINT)), user_id) AS uid FROM service_calls WHERE kind = 'notifications_read_all')
SELECT n.notification_id, n.user_id,
       CASE WHEN EXISTS (SELECT 1 FROM ids WHERE ids.nid = n.notification_id)
              OR EXISTS (SELECT 1 FROM us JOIN users u ON u.user_id = us.uid WHERE us.uid = n.user_id)
            THEN true ELSE n.is_read END AS is_read
FROM notifications n
