-- Largest employee number.
SELECT max(emp_no) AS max_emp_no FROM employees
