-- Current employees per normalized title.
SELECT lower(trim(title, E' \t\r\n')) AS title, count(DISTINCT emp_no) AS headcount
FROM titles WHERE to_date > DATE '2026-01-01' AND title IS NOT NULL GROUP BY 1
