-- Addition, subtraction and exact division on salaries.
SELECT emp_no, from_date, salary, salary + 1000 AS plus, salary - 1000 AS minus,
       CAST((((2 * abs(salary::HUGEINT) * 10000 + 12) // 24) * sign(salary))::DECIMAL(23,0) * 0.0001::DECIMAL(5,4) AS DECIMAL(23,4)) AS monthly
FROM salaries WHERE salary IS NOT NULL
