-- Current employees by ten-year age band (completed years on 2026-01-01) and gender.
WITH p AS (SELECT DISTINCT emp_no FROM salaries WHERE to_date > DATE '2026-01-01'),
e AS (SELECT DISTINCT * FROM employees WHERE birth_date IS NOT NULL),
a AS (SELECT e.emp_no,
             2026 - year(e.birth_date) - CASE WHEN month(e.birth_date) > 1 OR day(e.birth_date) > 1 THEN 1 ELSE 0 END AS age,
             upper(trim(e.gender, E' \t\r\n')) AS gender
      FROM e JOIN p USING (emp_no))
SELECT (floor(age / 10) * 10)::INT AS band_start, gender, count(DISTINCT emp_no) AS headcount FROM a GROUP BY 1, 2
