-- Hire requests tagged with the first failing check.
WITH h AS (SELECT DISTINCT * FROM hire_requests), t AS (SELECT DISTINCT lower(title) AS t FROM titles WHERE title IS NOT NULL)
SELECT request_id,
  CASE WHEN birth_date IS NULL OR first_name IS NULL OR last_name IS NULL OR gender IS NULL OR dept_no IS NULL
            OR salary IS NULL OR title IS NULL THEN 'NULL_ARGUMENT'
       WHEN lower(title) NOT IN (SELECT t FROM t) THEN 'UNKNOWN_TITLE'
       WHEN round(salary, 0) < 30000 THEN 'SALARY_BELOW_MINIMUM' END AS error_code
FROM h
