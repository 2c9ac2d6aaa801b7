-- Salary rows started by and current on 2026-01-01.
SELECT * FROM salaries WHERE from_date <= DATE '2026-01-01' AND to_date > DATE '2026-01-01'
