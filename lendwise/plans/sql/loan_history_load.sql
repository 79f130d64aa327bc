-- The loan extract without repeated rows and without rows breaking the loan table's rules.
SELECT * FROM (SELECT DISTINCT * FROM loans)
WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND due_date IS NOT NULL AND (status IS NULL OR length(status) <= 20)
