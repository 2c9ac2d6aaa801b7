-- Distinct requests per kind and UTC hour of submission.
WITH u AS (SELECT DISTINCT request_id, 'hire' AS kind, submitted_at FROM hire_requests
  UNION ALL SELECT DISTINCT request_id, 'salary', submitted_at FROM salary_requests
  UNION ALL SELECT DISTINCT request_id, 'retire', submitted_at FROM retire_requests)
SELECT kind, date_trunc('hour', submitted_at) AS window_start, date_trunc('hour', submitted_at) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT request_id) AS requests
FROM u GROUP BY 1, 2, 3
