-- Current salary rows paired with current department rows.
WITH s AS (SELECT DISTINCT * FROM salaries WHERE to_date > DATE '2026-01-01'),
d AS (SELECT DISTINCT * FROM dept_emp WHERE to_date > DATE '2026-01-01' AND dept_no IS NOT NULL)
SELECT s.emp_no, s.salary, d.dept_no FROM s JOIN d USING (emp_no)
