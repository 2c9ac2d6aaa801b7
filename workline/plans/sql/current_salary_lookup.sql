-- Current salary of each employee named in salary requests; ambiguous ones marked.
WITH k AS (SELECT DISTINCT emp_no FROM salary_requests WHERE emp_no IS NOT NULL),
c AS (SELECT emp_no, count(*) AS n, max(salary) AS s FROM (SELECT DISTINCT * FROM salaries WHERE to_date > DATE '2026-01-01') GROUP BY 1)
SELECT k.emp_no, CASE WHEN c.n = 1 THEN c.s END AS salary, CASE WHEN c.n > 1 THEN 'MULTIPLE_CURRENT_ROWS' END AS error
FROM k LEFT JOIN c USING (emp_no)
