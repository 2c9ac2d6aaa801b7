-- Exact mean of current pair salaries per department.
WITH s AS (SELECT DISTINCT * FROM salaries WHERE to_date > DATE '2026-01-01'),
d AS (SELECT DISTINCT * FROM dept_emp WHERE to_date > DATE '2026-01-01' AND dept_no IS NOT NULL),
g AS (SELECT d.dept_no, sum(s.salary)::HUGEINT AS s, count(s.salary) AS c FROM s JOIN d USING (emp_no) GROUP BY 1)
SELECT dept_no, CASE WHEN c = 0 THEN NULL ELSE CAST((((2 * abs(s) * 10000 + c) // (2 * c)) * sign(s))::DECIMAL(23,0) * 0.0001::DECIMAL(5,4) AS DECIMAL(23,4)) END AS avg_salary FROM g
