-- Salary rows per start year.
SELECT year(from_date)::INT AS year, count(*) AS rows FROM salaries GROUP BY 1
