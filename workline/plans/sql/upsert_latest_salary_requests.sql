-- Latest requested salary per employee over distinct request ids.
WITH r AS (SELECT DISTINCT * FROM salary_requests WHERE emp_no IS NOT NULL AND salary IS NOT NULL)
SELECT emp_no, arg_max(salary, request_id) AS salary, max(request_id) AS last_request_id,
       arg_max(submitted_at, request_id) AS submitted_at, count(DISTINCT request_id) AS requests
FROM r GROUP BY 1
