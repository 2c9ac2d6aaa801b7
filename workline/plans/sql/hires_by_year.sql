-- Employees hired per year.
SELECT year(hire_date)::INT AS year, count(DISTINCT emp_no) AS hires FROM employees WHERE hire_date IS NOT NULL GROUP BY 1
