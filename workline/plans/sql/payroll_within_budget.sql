-- Current rows paid lowest first while the running annual total stays under 12 x 500000.
WITH s AS (SELECT DISTINCT * FROM salaries WHERE to_date > DATE '2026-01-01' AND salary IS NOT NULL),
r AS (SELECT emp_no, salary, sum(salary::HUGEINT) OVER (ORDER BY salary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM s)
SELECT emp_no,
  CAST(((2 * salary * 10000 + 12) // 24)::DECIMAL(23,0) * 0.0001::DECIMAL(5,4) AS DECIMAL(23,4)) AS monthsal,
  ((2 * cum * 10000 + 12) // 24)::DECIMAL(38,0) * 0.0001::DECIMAL(5,4) AS total_sum
FROM r WHERE cum < 6000000
