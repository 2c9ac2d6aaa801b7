-- Mean salary per year over rows paid on some day of the year, up to 2005.
WITH s AS (SELECT DISTINCT * FROM salaries WHERE salary IS NOT NULL AND to_date IS NOT NULL AND from_date < to_date),
x AS (SELECT salary, unnest(range(year(from_date), least(year(to_date - 1), 2005) + 1)) AS year FROM s),
g AS (SELECT year::INT AS year, sum(salary)::HUGEINT AS s, count(salary) AS c FROM x GROUP BY 1)
SELECT year, round(((2 * abs(s) * 10000 + c) // (2 * c)) * sign(s) / 10000.0)::BIGINT AS avg_salary FROM g
