-- Groups of any year whose pair count equals some year's largest pair count.
WITH s AS (SELECT DISTINCT * FROM salaries),
d AS (SELECT DISTINCT * FROM dept_emp WHERE dept_no IS NOT NULL),
g AS (SELECT d.dept_no, year(s.from_date)::INT AS year, count(*) AS n, sum(s.salary)::HUGEINT AS s, count(s.salary) AS c
      FROM s JOIN d USING (emp_no) GROUP BY 1, 2),
m AS (SELECT year, max(n) AS n FROM g GROUP BY 1)
SELECT m.year, g.dept_no, CASE WHEN g.c = 0 THEN NULL
  ELSE CAST((((2 * abs(g.s) * 10000 + g.c) // (2 * g.c)) * sign(g.s))::DECIMAL(23,0) * 0.0001::DECIMAL(5,4) AS DECIMAL(23,4)) END AS avgsal
FROM m JOIN g ON g.n = m.n
