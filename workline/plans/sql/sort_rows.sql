-- Current salary rows, highest salary first.
SELECT * FROM salaries WHERE to_date > DATE '2026-01-01' ORDER BY salary DESC NULLS LAST, emp_no, from_date, to_date
