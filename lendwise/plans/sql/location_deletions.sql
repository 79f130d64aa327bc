-- location_delete calls: the first call for an existing level deletes it and unshelves its copies.
WITH c AS (SELECT call_id, coalesce(TRY_CAST(json_extract_string(body, '$.location_id') AS BIGINT), CAST(trunc(TRY_CAST(json_extract_string(body, '$.location_id') AS DOUBLE)) AS BIGINT)) AS location_id FROM service_calls WHERE kind = 'location_delete'),
f AS (SELECT location_id, min(call_id) AS first_call FROM c GROUP BY location_id)
SELECT c.call_id, c.location_id,
       (c.location_id IN (SELECT location_id FROM locations) AND c.call_id = f.first_call) AS deleted,
       CASE WHEN c.location_id IN (SELECT location_id FROM locations) AND c.call_id = f.first_call
            THEN (SELECT count(*) FROM books b WHERE b.location_id = c.location_id) ELSE 0 END::BIGINT AS copies_unshelved
FROM c LEFT JOIN f ON c.location_id = f.location_id
