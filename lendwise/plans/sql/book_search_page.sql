-- First page (20 rows) of the search for 'lịch sử', newest copy ids first, with the match count.
WITH m AS (SELECT * FROM books WHERE (lower(title) LIKE '%lịch sử%' OR lower(author) LIKE '%lịch sử%' OR lower(isbn) LIKE '%lịch sử%' OR lower(description) LIKE '%lịch sử%')),
p AS (SELECT *, row_number() OVER (ORDER BY book_id DESC) AS rank, count(*) OVER () AS total FROM m)
SELECT p.rank, p.total, p.book_id, p.title, c.name AS category_name, l.zone_name, l.shelf_id, l.level_number
FROM p LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN locations l ON p.location_id = l.location_id
WHERE p.rank <= 20
