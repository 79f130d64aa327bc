-- Cleaned catalog-profile rows with the import's defaults.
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
  WHERE title IS NOT NULL AND title <> '' AND title <> 'nan')
SELECT * FROM cleaned
