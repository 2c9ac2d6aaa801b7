-- Current salary rows with the running total of current salaries up to their amount (ties share it).
WITH s AS (SELECT * FROM salaries WHERE to_date > DATE '2026-01-01' AND salary IS NOT NULL)
SELECT emp_no, salary, from_date, to_date,
       (sum(salary::HUGEINT) OVER (ORDER BY salary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(38,0) AS running_total
FROM s
