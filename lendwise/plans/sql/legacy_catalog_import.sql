-- The older lookup-only import of legacy-profile rows.
WITH r AS (
  SELECT upload_id, row_no, isbn, title, author, image_url,
    CASE WHEN genre IS NULL OR regexp_replace(genre, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' THEN 'Chưa phân loại' ELSE regexp_replace(genre, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END AS genre,
    coalesce(location_code, '') AS code
  FROM catalog_rows WHERE profile = 'legacy' AND title IS NOT NULL AND title <> ''),
p AS (
  SELECT *, contains(code, '-') AS has_dash,
    CASE string_split(code, '-')[1] WHEN 'K1' THEN 'A' WHEN 'K2' THEN 'B' WHEN 'K3' THEN 'C' WHEN 'K4' THEN 'D' WHEN 'K5' THEN 'E' END AS zone,
    replace(string_split(code, '-')[2], 'T', 'Kệ ') AS shelf,
    CASE WHEN len(string_split(code, '-')) = 2 THEN 1 ELSE TRY_CAST(regexp_replace(replace(string_split(code, '-')[3], 'H', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS INT) END AS level
  FROM r)
SELECT p.upload_id, p.row_no, left(p.isbn, 20) AS isbn, left(p.title, 255) AS title,
  left(CASE WHEN p.author IS NULL OR regexp_replace(p.author, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' THEN 'Ẩn danh' ELSE p.author END, 255) AS author,
  p.genre,
  CASE WHEN p.has_dash THEN (SELECT min(l.location_id) FROM locations l
       WHERE l.zone_name = p.zone AND l.shelf_id = p.shelf AND l.level_number = p.level) END AS location_id,
  left(p.image_url, 500) AS image_url, 50000.0::DOUBLE AS market_price, 'available' AS status
FROM p WHERE NOT (p.has_dash AND p.level IS NULL)
