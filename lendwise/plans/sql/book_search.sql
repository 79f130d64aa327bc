-- Copies whose title, author, isbn or description contains 'lịch sử' in any letter case.
SELECT book_id, isbn, title, author, category_id FROM books WHERE (lower(title) LIKE '%lịch sử%' OR lower(author) LIKE '%lịch sử%' OR lower(isbn) LIKE '%lịch sử%' OR lower(description) LIKE '%lịch sử%')
