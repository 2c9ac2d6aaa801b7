-- Mean salary by department and year where salary, membership and year share a day.
WITH s AS (SELECT DISTINCT * FROM salaries WHERE salary IS NOT NULL AND to_date IS NOT NULL AND from_date < to_date),
d AS (SELECT DISTINCT * FROM dept_emp WHERE dept_no IS NOT NULL AND to_date IS NOT NULL AND from_date < to_date),
j AS (SELECT s.emp_no, d.dept_no, s.salary, greatest(s.from_date, d.from_date) AS lo, least(s.to_date, d.to_date) AS hi
      FROM s JOIN d USING (emp_no)),
x AS (SELECT dept_no, salary, unnest(range(year(lo), least(year(hi - 1), 2026) + 1)) AS year FROM j WHERE lo < hi),
g AS (SELECT dept_no, year::INT AS year, sum(salary)::HUGEINT AS s, count(salary) AS c FROM x GROUP BY 1, 2)
SELECT dept_no, year, CAST((((2 * abs(s) * 10000 + c) // (2 * c)) * sign(s))::DECIMAL(23,0) * 0.0001::DECIMAL(5,4) AS DECIMAL(23,4)) AS avg_sal FROM g
