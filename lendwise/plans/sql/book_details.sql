-- Every copy with its category and location as nested records.
SELECT b.book_id, b.isbn, b.title, b.author, b.status, b.market_price,
  CASE WHEN c.category_id IS NULL THEN NULL
       ELSE {'category_id': c.category_id, 'name': c.name, 'description': c.description} END AS category,
  CASE WHEN l.location_id IS NULL THEN NULL
       ELSE {'location_id': l.location_id, 'zone_name': l.zone_name, 'shelf_id': l.shelf_id,
             'level_number': l.level_number, 'max_capacity': l.max_capacity} END AS location
FROM books b LEFT JOIN categories c ON b.category_id = c.category_id
LEFT JOIN locations l ON b.location_id = l.location_id
