-- Employees whose pay ended, by year of the last end date.
WITH e AS (SELECT emp_no, max(to_date) AS leave_date, bool_or(to_date > DATE '2026-01-01') AS cur FROM salaries GROUP BY 1)
SELECT year(leave_date)::INT AS year, count(*) AS leavers FROM e WHERE NOT coalesce(cur, false) AND leave_date IS NOT NULL GROUP BY 1
