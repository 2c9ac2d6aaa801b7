-- Newest salary row per employee.
SELECT emp_no, salary, from_date, to_date FROM salaries
QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, salary NULLS FIRST, to_date NULLS FIRST) = 1
