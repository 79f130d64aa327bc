-- Whether each toggled (member, copy) pair was a favorite before the toggles.
SELECT p.user_id, p.book_id, f.user_id IS NOT NULL AS is_favorite
FROM (SELECT DISTINCT user_id, book_id FROM service_calls WHERE kind = 'favorite_toggle') p
LEFT JOIN (SELECT DISTINCT user_id, book_id FROM favorites) f ON p.user_id = f.user_id AND p.book_id = f.book_id
