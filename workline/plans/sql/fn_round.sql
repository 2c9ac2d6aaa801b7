-- Monthly amounts rounded to whole numbers.
SELECT emp_no, salary, from_date, round((((2 * abs(salary::HUGEINT) * 10000 + 12) // 24) * sign(salary)) / 10000.0)::BIGINT AS monthly_whole
FROM salaries WHERE salary IS NOT NULL
