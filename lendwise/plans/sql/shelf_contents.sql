-- Every level of shelf 'Ke 1' (any zone) with its copies; empty levels kept.
SELECT l.location_id, l.zone_name, l.level_number, b.book_id, b.title, b.image_url, b.isbn
FROM locations l LEFT JOIN books b ON b.location_id = l.location_id
WHERE l.shelf_id = 'Ke 1'
