-- Mean current salary of men and women per department and the gap in percent.
WITH s AS (SELECT DISTINCT * FROM salaries WHERE to_date > DATE '2026-01-01' AND salary IS NOT NULL),
d AS (SELECT DISTINCT * FROM dept_emp WHERE to_date > DATE '2026-01-01' AND dept_no IS NOT NULL),
p AS (SELECT s.emp_no, d.dept_no, s.salary FROM s JOIN d USING (emp_no)),
e AS (SELECT DISTINCT emp_no, upper(trim(gender, E' \t\r\n')) AS g FROM employees),
j AS (SELECT p.*, e.g FROM p JOIN e USING (emp_no) WHERE e.g IN ('M', 'F')),
a AS (SELECT dept_no, avg(salary) FILTER (WHERE g = 'M') AS avg_salary_m, avg(salary) FILTER (WHERE g = 'F') AS avg_salary_f
      FROM j GROUP BY 1)
SELECT dept_no, avg_salary_m, avg_salary_f, 100.0 * (avg_salary_m - avg_salary_f) / avg_salary_m AS gap_pct FROM a
