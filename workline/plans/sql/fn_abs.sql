-- Absolute interval lengths.
SELECT emp_no, from_date, to_date, abs(to_date - from_date)::INT AS abs_days FROM salaries WHERE to_date IS NOT NULL
