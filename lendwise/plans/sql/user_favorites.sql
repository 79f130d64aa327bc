-- Favorites naming an existing copy, with its isbn and title.
SELECT f.user_id, f.book_id, b.isbn, b.title FROM favorites f JOIN books b ON f.book_id = b.book_id
