-- The reporting date and its current salary rows.
SELECT DATE '2026-01-01' AS as_of, count(*) AS current_rows FROM salaries WHERE to_date > DATE '2026-01-01'
