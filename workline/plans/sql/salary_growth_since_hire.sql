-- First and current salary and growth of each currently paid employee.
WITH s AS (SELECT DISTINCT * FROM salaries WHERE salary IS NOT NULL),
f AS (SELECT emp_no, salary AS first_salary FROM s QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date, salary) = 1),
c AS (SELECT emp_no, salary AS current_salary FROM s WHERE to_date > DATE '2026-01-01'
      QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, salary) = 1)
SELECT c.emp_no, f.first_salary, c.current_salary,
       CASE WHEN f.first_salary <> 0 THEN 100.0 * (c.current_salary - f.first_salary) / f.first_salary END AS growth_pct
FROM c JOIN f USING (emp_no)
