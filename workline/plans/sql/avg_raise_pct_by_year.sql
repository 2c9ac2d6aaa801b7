-- Salary changes and their mean percentage per year.
WITH s AS (SELECT DISTINCT * FROM salaries WHERE salary IS NOT NULL),
x AS (SELECT emp_no, from_date, salary, lag(salary) OVER (PARTITION BY emp_no ORDER BY from_date, to_date NULLS LAST, salary) AS prev FROM s)
SELECT year(from_date)::INT AS year, count(*) AS changes, avg(CASE WHEN prev <> 0 THEN 100.0 * (salary - prev) / prev END) AS avg_raise_pct
FROM x WHERE prev IS NOT NULL GROUP BY 1
