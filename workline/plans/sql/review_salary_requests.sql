WITH asked AS (
    SELECT request_id, any_value(emp_no) AS emp_no, any_value(salary) AS requested, any_value(submitted_at)::DATE AS d
    FROM salary_requests GROUP BY request_id
), days AS (
    SELECT DISTINCT d FROM asked
), paid AS (
    SELECT d, emp_no, salary FROM days JOIN salaries ON from_date <= d AND d < to_date
    QUALIFY row_number() OVER (PARTITION BY d, emp_no ORDER BY from_date DESC, salary NULLS LAST) = 1
), placed AS (
    SELECT d, emp_no, dept_no FROM days JOIN dept_emp ON from_date <= d AND d < to_date
    QUALIFY row_number() OVER (PARTITION BY d, emp_no ORDER BY from_date DESC, dept_no NULLS LAST) = 1
), means AS (
    SELECT d, dept_no, avg(salary) AS dept_mean FROM placed JOIN paid USING (d, emp_no) GROUP BY ALL
)
SELECT request_id, a.emp_no, requested, p.salary AS old_salary, q.dept_no,
       CASE WHEN p.salary <> 0 THEN 100.0::DOUBLE * (requested - p.salary) / p.salary END AS raise_pct, m.dept_mean
FROM asked a LEFT JOIN paid p ON p.d = a.d AND p.emp_no = a.emp_no LEFT JOIN placed q ON q.d = a.d AND q.emp_no = a.emp_no
LEFT JOIN means m ON m.d = a.d AND m.dept_no = q.dept_no
