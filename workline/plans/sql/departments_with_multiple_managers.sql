-- Departments with two or more current managers.
WITH c AS (SELECT DISTINCT * FROM dept_manager WHERE to_date > DATE '2026-01-01')
SELECT dept_no, count(DISTINCT emp_no) AS managers, min(from_date) AS earliest_from, max(from_date) AS latest_from
FROM c GROUP BY 1 HAVING count(DISTINCT emp_no) >= 2
