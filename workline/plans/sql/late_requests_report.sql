-- Requests submitted before some earlier-applied request.
WITH u AS (SELECT DISTINCT request_id, 'hire' AS kind, submitted_at FROM hire_requests
  UNION ALL SELECT DISTINCT request_id, 'salary', submitted_at FROM salary_requests
  UNION ALL SELECT DISTINCT request_id, 'retire', submitted_at FROM retire_requests),
r AS (SELECT *, max(submitted_at) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM u)
SELECT request_id, kind, submitted_at, (epoch_us(pm) - epoch_us(submitted_at))::BIGINT AS lateness_us FROM r WHERE submitted_at < pm
