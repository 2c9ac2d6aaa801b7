-- Valid hire requests numbered after the largest employee number.
WITH h AS (SELECT DISTINCT * FROM hire_requests), t AS (SELECT DISTINCT lower(title) AS t FROM titles WHERE title IS NOT NULL),
ok AS (SELECT request_id FROM h WHERE birth_date IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
       AND gender IS NOT NULL AND dept_no IS NOT NULL AND salary IS NOT NULL AND title IS NOT NULL
       AND lower(title) IN (SELECT t FROM t) AND round(salary, 0) >= 30000)
SELECT request_id, ((SELECT coalesce(max(emp_no), 0) FROM employees) + row_number() OVER (ORDER BY request_id))::BIGINT AS emp_no FROM ok
