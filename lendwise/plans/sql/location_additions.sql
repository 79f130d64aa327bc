-- location_create calls as new shelf levels, capacity 50 unless given.
SELECT call_id, json_extract_string(body, '$.zone_name') AS zone_name, json_extract_string(body, '$.shelf_id') AS shelf_id,
       CAST(coalesce(TRY_CAST(json_extract_string(body, '$.level_number') AS BIGINT), CAST(trunc(TRY_CAST(json_extract_string(body, '$.level_number') AS DOUBLE)) AS BIGINT)) AS INT) AS level_number, coalesce(CAST(coalesce(TRY_CAST(json_extract_string(body, '$.max_capacity') AS BIGINT), CAST(trunc(TRY_CAST(json_extract_string(body, '$.max_capacity') AS DOUBLE)) AS BIGINT)) AS INT), 50) AS max_capacity
FROM service_calls WHERE kind = 'location_create'
