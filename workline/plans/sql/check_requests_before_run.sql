-- The first failing test of each request, taken alone.
WITH t AS (SELECT DISTINCT lower(title) AS title FROM titles WHERE title IS NOT NULL),
a AS (SELECT DISTINCT emp_no FROM salaries WHERE to_date > DATE '2026-01-01'),
h AS (SELECT DISTINCT * FROM hire_requests), c AS (SELECT DISTINCT * FROM salary_requests), r AS (SELECT DISTINCT * FROM retire_requests)
SELECT request_id, 'hire' AS kind, CASE
  WHEN birth_date IS NULL OR first_name IS NULL OR last_name IS NULL OR gender IS NULL OR dept_no IS NULL OR salary IS NULL OR title IS NULL THEN 'NULL_ARGUMENT'
  WHEN lower(title) NOT IN (SELECT title FROM t) THEN 'UNKNOWN_TITLE' WHEN round(salary, 0) < 30000 THEN 'SALARY_BELOW_MINIMUM' END AS error_code FROM h
UNION ALL SELECT request_id, 'salary', CASE WHEN emp_no IS NULL OR salary IS NULL THEN 'NULL_ARGUMENT'
  WHEN emp_no NOT IN (SELECT emp_no FROM a) THEN 'EMPLOYEE_NOT_ACTIVE' END FROM c
UNION ALL SELECT request_id, 'retire', CASE WHEN emp_no IS NULL THEN 'NULL_ARGUMENT'
  WHEN emp_no NOT IN (SELECT emp_no FROM a) THEN 'EMPLOYEE_NOT_ACTIVE' END FROM r
