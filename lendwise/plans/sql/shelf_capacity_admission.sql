-- Shelved cleaned rows admitted in file order until their shelf level holds 50 copies.
WITH cleaned AS (
  SELECT upload_id, row_no, title, nullif(isbn, '') AS isbn,
    CASE WHEN author IS NULL OR regexp_replace(author, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' THEN 'Chưa rõ' ELSE author END AS author,
    CASE WHEN genre IS NULL OR genre = '' THEN 'Chưa phân loại' ELSE genre END AS genre,
    CASE WHEN location_code IS NULL OR regexp_replace(location_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' THEN '' ELSE location_code END AS location_code,
    CASE WHEN description IS NULL OR regexp_replace(description, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' THEN '' ELSE description END AS description,
    CASE WHEN image_url IS NULL OR regexp_replace(image_url, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' THEN '' ELSE image_url END AS image_url,
    CASE WHEN (pages_d IS NOT NULL AND NOT isnan(pages_d) AND NOT isinf(pages_d)) THEN TRY_CAST(trunc(pages_d) AS INT) END AS pages,
    CASE WHEN (price_d IS NOT NULL AND NOT isnan(price_d) AND NOT isinf(price_d)) THEN price_d ELSE 0.0 END AS price,
    'available' AS status
  FROM (
    SELECT upload_id, row_no, regexp_replace(title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS title, regexp_replace(isbn, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS isbn, regexp_replace(genre, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS genre,
           author, location_code, description, image_url, TRY_CAST(regexp_replace(pages, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) AS pages_d, TRY_CAST(regexp_replace(price, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) AS price_d
    FROM catalog_rows WHERE profile = 'catalog')
  WHERE title IS NOT NULL AND title <> '' AND title <> 'nan'),
parsed AS (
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
    FROM (SELECT upload_id, row_no, coalesce(location_code, '') AS code FROM cleaned))),
resolved AS (
  SELECT k.zone, k.shelf, k.level, min(l.location_id) AS location_id
  FROM (SELECT DISTINCT zone, shelf, level FROM parsed WHERE outcome = 'shelved') k
  LEFT JOIN locations l ON l.zone_name = k.zone AND l.shelf_id = k.shelf AND l.level_number = k.level
  GROUP BY 1, 2, 3),
used AS (SELECT location_id, count(*) AS used FROM books WHERE location_id IS NOT NULL GROUP BY 1),
pos AS (
  SELECT p.upload_id, p.row_no, p.zone, p.shelf, p.level, coalesce(u.used, 0) AS used,
         row_number() OVER (PARTITION BY p.zone, p.shelf, p.level ORDER BY p.upload_id, p.row_no) AS pos
  FROM parsed p JOIN resolved r ON p.zone = r.zone AND p.shelf = r.shelf AND p.level = r.level
  LEFT JOIN used u ON u.location_id = r.location_id
  WHERE p.outcome = 'shelved')
SELECT upload_id, row_no, zone, shelf, level, used + pos <= 50 AS admitted,
       CASE WHEN used + pos <= 50 THEN pos::INT END AS seat
FROM pos
