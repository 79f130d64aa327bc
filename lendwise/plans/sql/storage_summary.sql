-- Shelf capacity, copies shelved and free space.
WITH u AS (SELECT l.location_id, coalesce(l.max_capacity, 50) AS cap,
                  (SELECT count(*) FROM books b WHERE b.location_id = l.location_id) AS used
           FROM locations l)
SELECT sum(cap)::BIGINT AS total_capacity, sum(used)::BIGINT AS total_used, (sum(cap) - sum(used))::BIGINT AS total_empty FROM u
