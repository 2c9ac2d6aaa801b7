-- Moves between consecutive departments of an employee.
WITH d AS (SELECT DISTINCT * FROM dept_emp WHERE dept_no IS NOT NULL),
x AS (SELECT emp_no, dept_no, lag(dept_no) OVER (PARTITION BY emp_no ORDER BY from_date, dept_no, to_date) AS prev FROM d)
SELECT prev AS from_dept, dept_no AS to_dept, count(*) AS moves, count(DISTINCT emp_no) AS employees
FROM x WHERE prev IS NOT NULL AND prev <> dept_no GROUP BY 1, 2
