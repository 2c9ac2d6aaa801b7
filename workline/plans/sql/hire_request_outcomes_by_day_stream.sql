-- Distinct hire requests per UTC day and validation outcome.
WITH h AS (SELECT DISTINCT * FROM hire_requests),
t AS (SELECT DISTINCT lower(title) AS t FROM titles WHERE title IS NOT NULL),
o AS (SELECT h.request_id, h.submitted_at,
        CASE WHEN h.birth_date IS NULL OR h.first_name IS NULL OR h.last_name IS NULL OR h.gender IS NULL OR h.dept_no IS NULL
                  OR h.salary IS NULL OR h.title IS NULL THEN 'NULL_ARGUMENT'
             WHEN lower(h.title) NOT IN (SELECT t FROM t) THEN 'UNKNOWN_TITLE'
             WHEN round(h.salary, 0) < 30000 THEN 'SALARY_BELOW_MINIMUM' ELSE 'VALID' END AS outcome FROM h)
SELECT (submitted_at AT TIME ZONE 'UTC')::DATE AS day, outcome, count(DISTINCT request_id) AS requests FROM o GROUP BY 1, 2
