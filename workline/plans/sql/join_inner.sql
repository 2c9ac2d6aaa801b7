-- Salary rows with the employee's names.
WITH e AS (SELECT DISTINCT emp_no, first_name, last_name FROM employees)
SELECT s.emp_no, s.salary, s.from_date, s.to_date, e.first_name, e.last_name FROM salaries s JOIN e USING (emp_no)
