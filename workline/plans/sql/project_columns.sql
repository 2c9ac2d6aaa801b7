-- Salary rows with the exact monthly amount and the interval length.
SELECT emp_no, salary, from_date, to_date,
       CASE WHEN salary IS NULL THEN NULL ELSE CAST((((2 * abs(salary::HUGEINT) * 10000 + 12) // 24) * sign(salary))::DECIMAL(23,0) * 0.0001::DECIMAL(5,4) AS DECIMAL(23,4)) END AS monthsal,
       (to_date - from_date)::INT AS days
FROM salaries
