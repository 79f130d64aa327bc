-- The category table as stored.
SELECT category_id, name, description FROM categories
