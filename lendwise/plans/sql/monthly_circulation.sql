-- Lending per month over all loans and per category of the lent copy.
WITH l AS (SELECT DISTINCT ON (transaction_id) loans.*, b.category_id FROM loans LEFT JOIN books b USING (book_id)),
e AS (
  SELECT CAST(date_trunc('month', borrow_date) AS DATE) AS month, category_id, user_id, 1 AS loan, NULL AS ret, false AS late, 0 AS fee FROM l WHERE borrow_date IS NOT NULL
  UNION ALL
  SELECT CAST(date_trunc('month', return_date) AS DATE), category_id, NULL, NULL, 1, coalesce(return_date > due_date, false), coalesce(total_fee, 0) FROM l WHERE return_date IS NOT NULL
),
g AS (
  SELECT month, 'category' AS scope, category_id, count(loan) AS loans, count(DISTINCT user_id) AS borrowers, count(ret) AS returns, count(*) FILTER (late) AS late_returns, sum(fee) AS fee_income FROM e GROUP BY month, category_id
  UNION ALL
  SELECT month, 'all', NULL, count(loan), count(DISTINCT user_id), count(ret), count(*) FILTER (late), sum(fee) FROM e GROUP BY month
)
SELECT g.month, g.scope, g.category_id, c.name AS category_name, g.loans, g.borrowers, g.returns, g.late_returns, CAST(g.fee_income AS DECIMAL(22,2)) AS fee_income
FROM g LEFT JOIN categories c ON c.category_id = g.category_id
