-- Consecutive salary rows of each employee and the change between them.
WITH s AS (SELECT DISTINCT * FROM salaries WHERE salary IS NOT NULL),
x AS (SELECT emp_no, from_date, salary, lag(salary) OVER (PARTITION BY emp_no ORDER BY from_date, to_date NULLS LAST, salary) AS prev FROM s)
SELECT emp_no, from_date, prev AS old_salary, salary AS new_salary, salary - prev AS raise,
       CASE WHEN prev <> 0 THEN 100.0 * (salary - prev) / prev END AS raise_pct
FROM x WHERE prev IS NOT NULL
