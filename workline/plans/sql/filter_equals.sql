-- Salary history of employee 10001.
SELECT * FROM salaries WHERE emp_no = 10001
