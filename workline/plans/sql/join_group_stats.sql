-- Every current pair with its department mean and absolute difference.
WITH s AS (SELECT DISTINCT * FROM salaries WHERE to_date > DATE '2026-01-01'),
d AS (SELECT DISTINCT * FROM dept_emp WHERE to_date > DATE '2026-01-01' AND dept_no IS NOT NULL),
p AS (SELECT s.emp_no, d.dept_no, s.salary FROM s JOIN d USING (emp_no)),
m AS (SELECT dept_no, sum(salary)::HUGEINT AS s, count(salary) AS c FROM p GROUP BY 1),
a AS (SELECT dept_no, CASE WHEN c = 0 THEN NULL
        ELSE CAST((((2 * abs(s) * 10000 + c) // (2 * c)) * sign(s))::DECIMAL(23,0) * 0.0001::DECIMAL(5,4) AS DECIMAL(23,4)) END AS avgsal FROM m)
SELECT p.emp_no, p.dept_no, p.salary, a.avgsal::DECIMAL(23,4) AS avgsal, abs(p.salary::DECIMAL(19,0) - a.avgsal)::DECIMAL(24,4) AS saldif
FROM p JOIN a USING (dept_no)
