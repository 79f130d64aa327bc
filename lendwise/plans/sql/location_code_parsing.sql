-- Location codes of all catalog-profile rows parsed into zone, shelf and level.
WITH parsed AS (
  SELECT upload_id, row_no, outcome,
    CASE WHEN outcome = 'shelved' THEN CASE p1 WHEN 'K1' THEN 'Khu A' WHEN 'K2' THEN 'Khu B' WHEN 'K3' THEN 'Khu C'
         WHEN 'K4' THEN 'Khu D' WHEN 'K5' THEN 'Khu E' ELSE p1 END END AS zone,
    CASE WHEN outcome = 'shelved' THEN replace(p2, 'T', 'Ke ') END AS shelf,
    CASE WHEN outcome = 'shelved' THEN
      CASE WHEN (l IS NOT NULL AND NOT isnan(l) AND NOT isinf(l)) AND TRY_CAST(trunc(l) AS INT) IS NOT NULL AND trunc(l) <> 0 THEN CAST(trunc(l) AS INT) ELSE 1 END END AS level
  FROM (
    SELECT upload_id, row_no,
      CASE WHEN NOT contains(code, '-') THEN 'unshelved' WHEN len(string_split(code, '-')) < 3 THEN 'rejected' ELSE 'shelved' END AS outcome,
      string_split(code, '-')[1] AS p1, string_split(code, '-')[2] AS p2,
      TRY_CAST(regexp_replace(replace(string_split(code, '-')[3], 'H', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) AS l
    FROM (SELECT upload_id, row_no, coalesce(location_code, '') AS code FROM catalog_rows WHERE profile = 'catalog')))
SELECT * FROM parsed
