-- Request ids delivered more than once.
SELECT 'hire' AS kind, request_id, count(*) AS copies FROM hire_requests GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'salary', request_id, count(*) FROM salary_requests GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'retire', request_id, count(*) FROM retire_requests GROUP BY 2 HAVING count(*) > 1
