-- The ten shelf levels with the most free slots.
WITH u AS (SELECT l.*, coalesce(l.max_capacity, 50) AS capacity,
                  coalesce(l.max_capacity, 50) - (SELECT count(*) FROM books b WHERE b.location_id = l.location_id) AS empty_slots
           FROM locations l)
SELECT row_number() OVER (ORDER BY empty_slots DESC, location_id) AS rank, location_id, zone_name, shelf_id,
       level_number, empty_slots::BIGINT AS empty_slots, capacity::INT AS capacity
FROM u WHERE empty_slots > 0 QUALIFY rank <= 10
