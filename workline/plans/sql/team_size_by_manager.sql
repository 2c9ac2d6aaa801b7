-- Current managers with their department's current headcount.
WITH m AS (SELECT DISTINCT dept_no, emp_no FROM dept_manager WHERE to_date > DATE '2026-01-01'),
h AS (SELECT dept_no, count(DISTINCT emp_no) AS headcount FROM dept_emp WHERE to_date > DATE '2026-01-01' AND dept_no IS NOT NULL GROUP BY 1)
SELECT m.dept_no, m.emp_no, coalesce(h.headcount, 0) AS headcount FROM m LEFT JOIN h USING (dept_no)
