-- Salary requests naming no currently paid employee.
SELECT request_id, emp_no, salary FROM salary_requests
WHERE emp_no IS NOT NULL AND emp_no NOT IN (SELECT emp_no FROM salaries WHERE to_date > DATE '2026-01-01')
