-- Whole salary table with the latest current row of each retirement-listed employee closed on 2026-01-01.
WITH s AS (SELECT DISTINCT * FROM salaries),
k AS (SELECT DISTINCT emp_no FROM retire_requests WHERE emp_no IS NOT NULL),
t AS (SELECT s.* FROM s JOIN k USING (emp_no) WHERE to_date > DATE '2026-01-01'
      QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, salary NULLS FIRST, to_date) = 1)
SELECT s.emp_no, s.salary, s.from_date,
       CASE WHEN t.emp_no IS NOT NULL THEN DATE '2026-01-01' ELSE s.to_date END AS to_date, t.emp_no IS NOT NULL AS closed
FROM s LEFT JOIN t ON s.emp_no = t.emp_no AND s.from_date = t.from_date AND s.to_date = t.to_date
                   AND s.salary IS NOT DISTINCT FROM t.salary
