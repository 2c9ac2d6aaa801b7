-- Rows read, kept (distinct passing), quarantined and repeated per workforce table.
WITH t AS (
  SELECT 'employees' AS table_name, (emp_no IS NULL OR birth_date IS NULL OR first_name IS NULL OR last_name IS NULL
         OR gender IS NULL OR hire_date IS NULL) AS bad, md5(CAST((emp_no, birth_date, first_name, last_name, gender, hire_date) AS VARCHAR)) AS h FROM employees
  UNION ALL SELECT 'salaries', (emp_no IS NULL OR salary IS NULL OR from_date IS NULL OR to_date IS NULL OR to_date < from_date),
         md5(CAST((emp_no, salary, from_date, to_date) AS VARCHAR)) FROM salaries
  UNION ALL SELECT 'dept_emp', (emp_no IS NULL OR dept_no IS NULL OR from_date IS NULL OR to_date IS NULL OR to_date < from_date),
         md5(CAST((emp_no, dept_no, from_date, to_date) AS VARCHAR)) FROM dept_emp
  UNION ALL SELECT 'titles', (emp_no IS NULL OR title IS NULL OR from_date IS NULL OR to_date IS NULL OR to_date < from_date),
         md5(CAST((emp_no, title, from_date, to_date) AS VARCHAR)) FROM titles
  UNION ALL SELECT 'dept_manager', (emp_no IS NULL OR dept_no IS NULL OR from_date IS NULL OR to_date IS NULL OR to_date < from_date),
         md5(CAST((emp_no, dept_no, from_date, to_date) AS VARCHAR)) FROM dept_manager)
SELECT table_name, count(*) AS rows_read, count(DISTINCT h) FILTER (WHERE NOT bad) AS rows_kept,
       count(*) FILTER (WHERE bad) AS rows_quarantined,
       count(*) FILTER (WHERE NOT bad) - count(DISTINCT h) FILTER (WHERE NOT bad) AS repeats_dropped
FROM t GROUP BY 1
