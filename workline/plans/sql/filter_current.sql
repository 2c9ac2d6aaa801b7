-- Salary rows current on 2026-01-01.
SELECT * FROM salaries WHERE to_date > DATE '2026-01-01'
