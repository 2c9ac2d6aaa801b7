-- Pair count and exact mean per department and salary start year.
WITH s AS (SELECT DISTINCT * FROM salaries), d AS (SELECT DISTINCT * FROM dept_emp WHERE dept_no IS NOT NULL),
g AS (SELECT d.dept_no, year(s.from_date)::INT AS year, count(*) AS n, sum(s.salary)::HUGEINT AS s, count(s.salary) AS c
      FROM s JOIN d USING (emp_no) GROUP BY 1, 2)
SELECT dept_no, year, n, CASE WHEN c = 0 THEN NULL ELSE CAST((((2 * abs(s) * 10000 + c) // (2 * c)) * sign(s))::DECIMAL(23,0) * 0.0001::DECIMAL(5,4) AS DECIMAL(23,4)) END AS avg_sal FROM g
