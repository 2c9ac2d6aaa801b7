-- Dense salary rank within each department, highest first.
WITH s AS (SELECT DISTINCT * FROM salaries WHERE to_date > DATE '2026-01-01' AND salary IS NOT NULL),
d AS (SELECT DISTINCT * FROM dept_emp WHERE to_date > DATE '2026-01-01' AND dept_no IS NOT NULL),
p AS (SELECT s.emp_no, d.dept_no, s.salary FROM s JOIN d USING (emp_no))
SELECT dept_no, emp_no, salary, dense_rank() OVER (PARTITION BY dept_no ORDER BY salary DESC)::INT AS salary_rank,
       count(*) OVER (PARTITION BY dept_no) AS dept_pairs
FROM p
