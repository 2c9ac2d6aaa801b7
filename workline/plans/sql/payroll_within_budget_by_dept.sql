-- Per department, current pairs paid lowest first while the department total stays under 12 x 500000.
WITH s AS (SELECT DISTINCT * FROM salaries WHERE to_date > DATE '2026-01-01' AND salary IS NOT NULL),
d AS (SELECT DISTINCT * FROM dept_emp WHERE to_date > DATE '2026-01-01' AND dept_no IS NOT NULL),
p AS (SELECT s.emp_no, d.dept_no, s.salary FROM s JOIN d USING (emp_no)),
r AS (SELECT dept_no, emp_no, salary, sum(salary::HUGEINT) OVER (PARTITION BY dept_no ORDER BY salary
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM p)
SELECT dept_no, emp_no,
  CAST(((2 * salary * 10000 + 12) // 24)::DECIMAL(23,0) * 0.0001::DECIMAL(5,4) AS DECIMAL(23,4)) AS monthsal,
  ((2 * cum * 10000 + 12) // 24)::DECIMAL(38,0) * 0.0001::DECIMAL(5,4) AS total_sum
FROM r WHERE cum < 6000000
