-- Manager rows as long as the longest current assignment.
WITH dm AS (SELECT DISTINCT * FROM dept_manager)
SELECT * FROM dm WHERE to_date - from_date = (SELECT max(to_date - from_date) FROM dm WHERE to_date > DATE '2026-01-01')
