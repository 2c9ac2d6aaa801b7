-- Manager assignment lengths in days.
SELECT emp_no, dept_no, from_date, to_date, (to_date - from_date)::INT AS days FROM dept_manager
