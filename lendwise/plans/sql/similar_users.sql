-- Ordered pairs of different members who borrowed the same copy.
WITH e AS (SELECT DISTINCT user_id, book_id FROM loans)
SELECT DISTINCT a.user_id, b.user_id AS similar_user_id FROM e a JOIN e b ON a.book_id = b.book_id AND a.user_id <> b.user_id
