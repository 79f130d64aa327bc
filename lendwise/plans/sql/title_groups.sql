-- All copies grouped by ISBN with counts and copies per shelf label.
WITH g AS (
  SELECT isbn, arg_min({'t': title, 'a': author, 'i': image_url}, book_id) AS f,
         count(*) AS total_copies,
         count(*) FILTER (WHERE status = 'borrowed') AS borrowed_count,
         count(*) FILTER (WHERE location_id IS NULL) AS copies_waiting
  FROM books GROUP BY isbn),
lab AS (
  SELECT b.isbn,
         'Khu ' || coalesce(l.zone_name, 'None') || ' - ' || coalesce(l.shelf_id, 'None') || ' - Tầng '
           || coalesce(CAST(l.level_number AS VARCHAR), 'None') AS location,
         count(*) AS cnt
  FROM books b JOIN locations l ON b.location_id = l.location_id GROUP BY 1, 2),
s AS (SELECT isbn, list({'location': location, 'count': cnt} ORDER BY location) AS location_summary FROM lab GROUP BY isbn)
SELECT g.isbn, g.f.t AS title, g.f.a AS author, g.f.i AS image_url, g.total_copies,
       g.total_copies - g.borrowed_count AS available_count, g.borrowed_count, g.copies_waiting,
       coalesce(s.location_summary, []) AS location_summary
FROM g LEFT JOIN s ON g.isbn IS NOT DISTINCT FROM s.isbn
