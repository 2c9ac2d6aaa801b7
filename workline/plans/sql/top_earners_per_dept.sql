-- Five best-paid current pairs per department.
WITH s AS (SELECT DISTINCT * FROM salaries WHERE to_date > DATE '2026-01-01' AND salary IS NOT NULL),
d AS (SELECT DISTINCT * FROM dept_emp WHERE to_date > DATE '2026-01-01' AND dept_no IS NOT NULL),
p AS (SELECT s.emp_no, d.dept_no, s.salary FROM s JOIN d USING (emp_no)),
r AS (SELECT dept_no, row_number() OVER (PARTITION BY dept_no ORDER BY salary DESC, emp_no)::INT AS rank, emp_no, salary FROM p)
SELECT * FROM r WHERE rank <= 5
