-- Largest pair count per year among department-year groups.
WITH s AS (SELECT DISTINCT * FROM salaries), d AS (SELECT DISTINCT * FROM dept_emp WHERE dept_no IS NOT NULL),
g AS (SELECT d.dept_no, year(s.from_date)::INT AS year, count(*) AS n FROM s JOIN d USING (emp_no) GROUP BY 1, 2)
SELECT year, max(n) AS max_n FROM g GROUP BY 1
