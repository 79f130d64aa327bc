-- Registrations marked paid when a payment webhook carries their order code.
WITH paid AS (SELECT DISTINCT coalesce(TRY_CAST(json_extract_string(body, '$.data.orderCode') AS BIGINT), CAST(trunc(TRY_CAST(json_extract_string(body, '$.data.orderCode') AS DOUBLE)) AS BIGINT)) AS oc FROM service_calls WHERE kind = 'payment_webhook')
SELECT r.request_id,
       CASE WHEN EXISTS (SELECT 1 FROM paid WHERE paid.oc = r.payos_order_code AND paid.oc <> 0) THEN 'paid' ELSE r.payment_status END AS payment_status
FROM registrations r
