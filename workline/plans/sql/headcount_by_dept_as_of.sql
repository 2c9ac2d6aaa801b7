-- Distinct current employees per department.
SELECT dept_no, count(DISTINCT emp_no) AS headcount FROM dept_emp
WHERE to_date > DATE '2026-01-01' AND dept_no IS NOT NULL GROUP BY 1
