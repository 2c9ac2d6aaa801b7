-- Changes between consecutive normalized titles of an employee.
WITH t AS (SELECT DISTINCT emp_no, lower(trim(title, E' \t\r\n')) AS title, from_date, to_date FROM titles WHERE title IS NOT NULL),
x AS (SELECT title, lag(title) OVER (PARTITION BY emp_no ORDER BY from_date, title, to_date) AS prev FROM t)
SELECT prev AS from_title, title AS to_title, count(*) AS transitions FROM x WHERE prev IS NOT NULL AND prev <> title GROUP BY 1, 2
