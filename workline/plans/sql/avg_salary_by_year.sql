-- Mean salary of rows starting in each year, exact to four decimals then whole, halves away from zero.
WITH s AS (SELECT DISTINCT * FROM salaries),
g AS (SELECT year(from_date)::INT AS year, sum(salary)::HUGEINT AS s, count(salary) AS c FROM s GROUP BY 1)
SELECT year, CASE WHEN c = 0 THEN NULL
  ELSE round(((2 * abs(s) * 10000 + c) // (2 * c)) * sign(s) / 10000.0)::BIGINT END AS avg_salary
FROM g
