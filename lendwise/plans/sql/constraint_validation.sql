-- Every row breaking a declared not-null, length, uniqueness or reference rule.
SELECT DISTINCT * FROM (
SELECT 'categories' AS table_name, CAST(category_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'name' AS column_name FROM categories WHERE name IS NULL
UNION ALL
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'user_code' AS column_name FROM users WHERE user_code IS NULL
UNION ALL
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'full_name' AS column_name FROM users WHERE full_name IS NULL
UNION ALL
SELECT 'registrations' AS table_name, CAST(request_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'user_code' AS column_name FROM registrations WHERE user_code IS NULL
UNION ALL
SELECT 'registrations' AS table_name, CAST(request_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'full_name' AS column_name FROM registrations WHERE full_name IS NULL
UNION ALL
SELECT 'loans' AS table_name, CAST(transaction_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'user_id' AS column_name FROM loans WHERE user_id IS NULL
UNION ALL
SELECT 'loans' AS table_name, CAST(transaction_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'book_id' AS column_name FROM loans WHERE book_id IS NULL
UNION ALL
SELECT 'loans' AS table_name, CAST(transaction_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'due_date' AS column_name FROM loans WHERE due_date IS NULL
UNION ALL
SELECT 'notifications' AS table_name, CAST(notification_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'title' AS column_name FROM notifications WHERE title IS NULL
UNION ALL
SELECT 'notifications' AS table_name, CAST(notification_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'content' AS column_name FROM notifications WHERE content IS NULL
UNION ALL
SELECT 'notifications' AS table_name, CAST(notification_id AS VARCHAR) AS row_key, 'not_null' AS rule, 'type' AS column_name FROM notifications WHERE type IS NULL
UNION ALL
SELECT 'categories', CAST(category_id AS VARCHAR), 'max_length', 'name' FROM categories WHERE length(name) > 100
UNION ALL
SELECT 'locations', CAST(location_id AS VARCHAR), 'max_length', 'zone_name' FROM locations WHERE length(zone_name) > 50
UNION ALL
SELECT 'locations', CAST(location_id AS VARCHAR), 'max_length', 'shelf_id' FROM locations WHERE length(shelf_id) > 20
UNION ALL
SELECT 'books', CAST(book_id AS VARCHAR), 'max_length', 'isbn' FROM books WHERE length(isbn) > 50
UNION ALL
SELECT 'books', CAST(book_id AS VARCHAR), 'max_length', 'title' FROM books WHERE length(title) > 1000
UNION ALL
SELECT 'books', CAST(book_id AS VARCHAR), 'max_length', 'author' FROM books WHERE length(author) > 1000
UNION ALL
SELECT 'books', CAST(book_id AS VARCHAR), 'max_length', 'status' FROM books WHERE length(status) > 20
UNION ALL
SELECT 'books', CAST(book_id AS VARCHAR), 'max_length', 'image_url' FROM books WHERE length(image_url) > 2000
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'max_length', 'user_code' FROM users WHERE length(user_code) > 20
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'max_length', 'full_name' FROM users WHERE length(full_name) > 255
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'max_length', 'gender' FROM users WHERE length(gender) > 10
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'max_length', 'phone_number' FROM users WHERE length(phone_number) > 15
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'max_length', 'email' FROM users WHERE length(email) > 100
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'max_length', 'nfc_tag_id' FROM users WHERE length(nfc_tag_id) > 50
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'max_length', 'user_type' FROM users WHERE length(user_type) > 20
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'max_length', 'status' FROM users WHERE length(status) > 20
UNION ALL
SELECT 'registrations', CAST(request_id AS VARCHAR), 'max_length', 'user_code' FROM registrations WHERE length(user_code) > 20
UNION ALL
SELECT 'registrations', CAST(request_id AS VARCHAR), 'max_length', 'full_name' FROM registrations WHERE length(full_name) > 255
UNION ALL
SELECT 'registrations', CAST(request_id AS VARCHAR), 'max_length', 'gender' FROM registrations WHERE length(gender) > 10
UNION ALL
SELECT 'registrations', CAST(request_id AS VARCHAR), 'max_length', 'phone_number' FROM registrations WHERE length(phone_number) > 15
UNION ALL
SELECT 'registrations', CAST(request_id AS VARCHAR), 'max_length', 'email' FROM registrations WHERE length(email) > 100
UNION ALL
SELECT 'registrations', CAST(request_id AS VARCHAR), 'max_length', 'invoice_image_url' FROM registrations WHERE length(invoice_image_url) > 500
UNION ALL
SELECT 'registrations', CAST(request_id AS VARCHAR), 'max_length', 'nfc_serial' FROM registrations WHERE length(nfc_serial) > 100
UNION ALL
SELECT 'notifications', CAST(notification_id AS VARCHAR), 'max_length', 'title' FROM notifications WHERE length(title) > 255
UNION ALL
SELECT 'notifications', CAST(notification_id AS VARCHAR), 'max_length', 'type' FROM notifications WHERE length(type) > 50
UNION ALL
SELECT 'categories', CAST(category_id AS VARCHAR), 'unique', 'category_id' FROM categories WHERE category_id IS NOT NULL AND (category_id) IN (SELECT (category_id) FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1)
UNION ALL
SELECT 'locations', CAST(location_id AS VARCHAR), 'unique', 'location_id' FROM locations WHERE location_id IS NOT NULL AND (location_id) IN (SELECT (location_id) FROM locations WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1)
UNION ALL
SELECT 'books', CAST(book_id AS VARCHAR), 'unique', 'book_id' FROM books WHERE book_id IS NOT NULL AND (book_id) IN (SELECT (book_id) FROM books WHERE book_id IS NOT NULL GROUP BY book_id HAVING count(*) > 1)
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'unique', 'user_id' FROM users WHERE user_id IS NOT NULL AND (user_id) IN (SELECT (user_id) FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
UNION ALL
SELECT 'loans', CAST(transaction_id AS VARCHAR), 'unique', 'transaction_id' FROM loans WHERE transaction_id IS NOT NULL AND (transaction_id) IN (SELECT (transaction_id) FROM loans WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)
UNION ALL
SELECT 'borrow_requests', CAST(request_id AS VARCHAR), 'unique', 'request_id' FROM borrow_requests WHERE request_id IS NOT NULL AND (request_id) IN (SELECT (request_id) FROM borrow_requests WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) > 1)
UNION ALL
SELECT 'return_requests', CAST(request_id AS VARCHAR), 'unique', 'request_id' FROM return_requests WHERE request_id IS NOT NULL AND (request_id) IN (SELECT (request_id) FROM return_requests WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) > 1)
UNION ALL
SELECT 'registrations', CAST(request_id AS VARCHAR), 'unique', 'request_id' FROM registrations WHERE request_id IS NOT NULL AND (request_id) IN (SELECT (request_id) FROM registrations WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) > 1)
UNION ALL
SELECT 'notifications', CAST(notification_id AS VARCHAR), 'unique', 'notification_id' FROM notifications WHERE notification_id IS NOT NULL AND (notification_id) IN (SELECT (notification_id) FROM notifications WHERE notification_id IS NOT NULL GROUP BY notification_id HAVING count(*) > 1)
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'unique', 'user_code' FROM users WHERE user_code IS NOT NULL AND (user_code) IN (SELECT (user_code) FROM users WHERE user_code IS NOT NULL GROUP BY user_code HAVING count(*) > 1)
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), 'unique', 'nfc_tag_id' FROM users WHERE nfc_tag_id IS NOT NULL AND (nfc_tag_id) IN (SELECT (nfc_tag_id) FROM users WHERE nfc_tag_id IS NOT NULL GROUP BY nfc_tag_id HAVING count(*) > 1)
UNION ALL
SELECT 'registrations', CAST(request_id AS VARCHAR), 'unique', 'user_code' FROM registrations WHERE user_code IS NOT NULL AND (user_code) IN (SELECT (user_code) FROM registrations WHERE user_code IS NOT NULL GROUP BY user_code HAVING count(*) > 1)
UNION ALL
SELECT 'registrations', CAST(request_id AS VARCHAR), 'unique', 'payos_order_code' FROM registrations WHERE payos_order_code IS NOT NULL AND (payos_order_code) IN (SELECT (payos_order_code) FROM registrations WHERE payos_order_code IS NOT NULL GROUP BY payos_order_code HAVING count(*) > 1)
UNION ALL
SELECT 'favorites', CAST(user_id AS VARCHAR) || ':' || CAST(book_id AS VARCHAR), 'unique', 'user_id:book_id' FROM favorites WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND (user_id, book_id) IN (SELECT (user_id, book_id) FROM favorites WHERE user_id IS NOT NULL AND book_id IS NOT NULL GROUP BY user_id, book_id HAVING count(*) > 1)
UNION ALL
SELECT 'books', CAST(book_id AS VARCHAR), 'foreign_key', 'category_id' FROM books WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
UNION ALL
SELECT 'books', CAST(book_id AS VARCHAR), 'foreign_key', 'location_id' FROM books WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
UNION ALL
SELECT 'loans', CAST(transaction_id AS VARCHAR), 'foreign_key', 'user_id' FROM loans WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'loans', CAST(transaction_id AS VARCHAR), 'foreign_key', 'book_id' FROM loans WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books WHERE book_id IS NOT NULL)
UNION ALL
SELECT 'borrow_requests', CAST(request_id AS VARCHAR), 'foreign_key', 'user_id' FROM borrow_requests WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'return_requests', CAST(request_id AS VARCHAR), 'foreign_key', 'user_id' FROM return_requests WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'favorites', CAST(user_id AS VARCHAR) || ':' || CAST(book_id AS VARCHAR), 'foreign_key', 'user_id' FROM favorites WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'favorites', CAST(user_id AS VARCHAR) || ':' || CAST(book_id AS VARCHAR), 'foreign_key', 'book_id' FROM favorites WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books WHERE book_id IS NOT NULL)
UNION ALL
SELECT 'notifications', CAST(notification_id AS VARCHAR), 'foreign_key', 'user_id' FROM notifications WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
)
