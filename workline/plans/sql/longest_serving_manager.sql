-- Managers whose assignment length equals the longest current assignment.
WITH dm AS (SELECT DISTINCT * FROM dept_manager),
l AS (SELECT max(to_date - from_date) AS len FROM dm WHERE to_date > DATE '2026-01-01'),
e AS (SELECT DISTINCT * FROM employees)
SELECT e.emp_no, e.birth_date, e.first_name, e.last_name, e.gender, e.hire_date,
       (DATE '2026-01-01' - dm.from_date)::INT AS days_in_role
FROM dm JOIN l ON dm.to_date - dm.from_date = l.len JOIN e ON e.emp_no = dm.emp_no
