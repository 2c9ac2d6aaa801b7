-- History rows and requests naming an employee missing from employees.
WITH k AS (SELECT DISTINCT emp_no FROM employees),
u AS (SELECT 'salaries' AS table_name, emp_no FROM salaries UNION ALL SELECT 'dept_emp', emp_no FROM dept_emp
      UNION ALL SELECT 'titles', emp_no FROM titles UNION ALL SELECT 'dept_manager', emp_no FROM dept_manager
      UNION ALL SELECT 'salary_requests', emp_no FROM salary_requests UNION ALL SELECT 'retire_requests', emp_no FROM retire_requests)
SELECT table_name, emp_no, count(*) AS rows FROM u WHERE emp_no IS NOT NULL AND emp_no NOT IN (SELECT emp_no FROM k) GROUP BY 1, 2
