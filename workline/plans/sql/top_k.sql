-- Ten highest current salary rows.
SELECT * FROM salaries WHERE to_date > DATE '2026-01-01' AND salary IS NOT NULL
ORDER BY salary DESC, emp_no, from_date, to_date LIMIT 10
