-- Days served from hire to departure or to the reporting date.
WITH e AS (SELECT DISTINCT emp_no, hire_date FROM employees WHERE hire_date IS NOT NULL),
s AS (SELECT emp_no, max(to_date) AS leave_date, bool_or(to_date > DATE '2026-01-01') AS cur FROM salaries GROUP BY 1),
lv AS (SELECT emp_no, leave_date FROM s WHERE NOT coalesce(cur, false) AND leave_date IS NOT NULL)
SELECT e.emp_no, e.hire_date, lv.leave_date, (coalesce(lv.leave_date, DATE '2026-01-01') - e.hire_date)::INT AS tenure_days
FROM e LEFT JOIN lv USING (emp_no)
