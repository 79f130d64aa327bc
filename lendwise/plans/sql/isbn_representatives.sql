-- The lowest-book_id copy of every ISBN.
SELECT b.isbn, b.book_id, b.title, b.author, b.description
FROM books b JOIN (SELECT isbn, min(book_id) AS m FROM books GROUP BY isbn) g ON b.book_id = g.m
