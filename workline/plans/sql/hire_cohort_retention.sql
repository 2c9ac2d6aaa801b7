-- Share of each year's hires still employed after each full year of service.
WITH s AS (SELECT emp_no, max(to_date) AS last_end, coalesce(bool_or(to_date > DATE '2026-01-01'), false) AS cur FROM salaries GROUP BY 1),
m AS (SELECT DISTINCT e.emp_no, e.hire_date, CASE WHEN NOT s.cur THEN s.last_end END AS leave_date
      FROM employees e JOIN s USING (emp_no) WHERE e.hire_date IS NOT NULL)
SELECT year(hire_date)::INT AS hire_year, y.years::INT AS years, count(*) AS hired,
       count(*) FILTER (WHERE leave_date IS NULL OR leave_date >= hire_date + to_years(y.years::INT)) AS retained,
       count(*) FILTER (WHERE leave_date IS NULL OR leave_date >= hire_date + to_years(y.years::INT)) / count(*) AS retention
FROM m JOIN range(1, 200) AS y(years) ON year(m.hire_date) + y.years < 2026 GROUP BY 1, 2
