-- Every shelf level with per-ISBN copy counts, ordered by zone, shelf and level.
WITH per AS (
  SELECT location_id, isbn, max(title) AS title, max(image_url) AS image_url, count(*) AS total_copies,
         count(*) FILTER (WHERE status = 'available') AS available_count,
         count(*) FILTER (WHERE status = 'borrowed') AS borrowed_count
  FROM books WHERE location_id IS NOT NULL GROUP BY 1, 2),
nest AS (
  SELECT location_id,
         list({'isbn': isbn, 'title': title, 'image_url': image_url, 'total_copies': total_copies,
               'available_count': available_count, 'borrowed_count': borrowed_count} ORDER BY isbn NULLS FIRST) AS unique_books,
         sum(total_copies) AS book_count
  FROM per GROUP BY 1)
SELECT row_number() OVER (ORDER BY l.zone_name NULLS LAST, l.shelf_id NULLS LAST, l.level_number NULLS LAST, l.location_id) AS rank,
       l.location_id, l.zone_name, l.shelf_id, l.level_number, l.max_capacity,
       coalesce(n.book_count, 0)::BIGINT AS book_count, coalesce(n.unique_books, []) AS unique_books
FROM locations l LEFT JOIN nest n USING (location_id)
