-- Salary rows below 30000.
SELECT * FROM salaries WHERE salary < 30000
