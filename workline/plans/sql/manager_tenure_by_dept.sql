-- Days each manager has led each department.
WITH c AS (SELECT DISTINCT * FROM dept_manager WHERE from_date < DATE '2026-01-01')
SELECT dept_no, emp_no, count(*) AS assignments, sum(least(to_date, DATE '2026-01-01') - from_date)::BIGINT AS days_served,
       bool_or(to_date > DATE '2026-01-01') AS is_current
FROM c GROUP BY 1, 2
