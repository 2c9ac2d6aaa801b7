-- Distinct employees per department valid on 31 December, 1985 to 2025.
WITH y AS (SELECT unnest(range(1985, 2026))::INT AS year)
SELECT y.year, d.dept_no, count(DISTINCT d.emp_no) AS headcount
FROM y JOIN dept_emp d ON d.from_date <= make_date(y.year, 12, 31) AND make_date(y.year, 12, 31) < d.to_date
WHERE d.dept_no IS NOT NULL GROUP BY 1, 2
