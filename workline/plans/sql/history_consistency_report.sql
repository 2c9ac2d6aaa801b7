-- Employees whose current salary, department and title flags disagree.
WITH u AS (SELECT emp_no, (to_date > DATE '2026-01-01')::INT AS s, 0 AS d, 0 AS t FROM salaries
  UNION ALL SELECT emp_no, 0, (to_date > DATE '2026-01-01')::INT, 0 FROM dept_emp
  UNION ALL SELECT emp_no, 0, 0, (to_date > DATE '2026-01-01')::INT FROM titles),
g AS (SELECT emp_no, max(coalesce(s, 0)) AS s, max(coalesce(d, 0)) AS d, max(coalesce(t, 0)) AS t FROM u GROUP BY 1)
SELECT emp_no, s = 1 AS has_salary, d = 1 AS has_dept, t = 1 AS has_title FROM g WHERE NOT (s = d AND d = t)
