-- Reminder mails for ongoing loans due within three days of 2025-06-30 or overdue.
WITH l AS (
  SELECT DISTINCT * FROM loans
  WHERE status = 'ongoing' AND due_date IS NOT NULL AND datediff('day', DATE '2025-06-30', CAST(due_date AS DATE)) <= 3)
SELECT l.transaction_id, l.user_id, u.email, u.full_name, b.title AS book_title,
       strftime(l.due_date, '%d/%m/%Y') AS due_text,
       CASE WHEN floor(coalesce(b.market_price, 0) * 0.1) <= 0 THEN '0 VND'
            ELSE replace(format('{:,}', CAST(floor(coalesce(b.market_price, 0) * 0.1) AS BIGINT)), ',', '.') || ' VND' END AS fee_text
FROM l JOIN users u ON l.user_id = u.user_id JOIN books b ON l.book_id = b.book_id
WHERE coalesce(u.email, '') <> ''
