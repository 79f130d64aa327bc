-- Locations with the bare zone letters C, D and E spelled out.
SELECT location_id, CASE WHEN zone_name IN ('C', 'D', 'E') THEN 'Khu ' || zone_name ELSE zone_name END AS zone_name,
       aisle_number, shelf_id, level_number, max_capacity, description
FROM locations
