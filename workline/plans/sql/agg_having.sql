-- Employees with more than one current salary row.
SELECT emp_no, count(*) AS rows FROM salaries WHERE to_date > DATE '2026-01-01' GROUP BY 1 HAVING count(*) > 1
