-- Every distinct history row of employee 10001.
SELECT 'salaries' AS table_name, from_date, to_date, salary::VARCHAR AS value FROM (SELECT DISTINCT * FROM salaries WHERE emp_no = 10001)
UNION ALL SELECT 'dept_emp', from_date, to_date, dept_no FROM (SELECT DISTINCT * FROM dept_emp WHERE emp_no = 10001)
UNION ALL SELECT 'titles', from_date, to_date, title FROM (SELECT DISTINCT * FROM titles WHERE emp_no = 10001)
UNION ALL SELECT 'dept_manager', from_date, to_date, dept_no FROM (SELECT DISTINCT * FROM dept_manager WHERE emp_no = 10001)
