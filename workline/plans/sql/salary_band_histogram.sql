-- Current salary rows and employees per 10000 band.
WITH s AS (SELECT DISTINCT * FROM salaries WHERE to_date > DATE '2026-01-01' AND salary IS NOT NULL)
SELECT (floor(salary / 10000) * 10000)::BIGINT AS band_start, count(*) AS rows, count(DISTINCT emp_no) AS employees
FROM s GROUP BY 1
