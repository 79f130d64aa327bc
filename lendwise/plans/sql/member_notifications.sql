-- Notifications ranked within each member, newest first.
SELECT notification_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, notification_id) AS rank,
       title, type, is_read, created_at
FROM notifications
