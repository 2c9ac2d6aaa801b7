-- Payroll valid on the first of each month, 1985 to 2025.
WITH m AS (SELECT (DATE '1985-01-01' + to_months(i::INT))::DATE AS month FROM range(0, 492) t(i)),
s AS (SELECT DISTINCT * FROM salaries WHERE salary IS NOT NULL),
g AS (SELECT m.month, count(*) AS paid_rows, count(DISTINCT s.emp_no) AS employees, sum(s.salary)::HUGEINT AS amt
      FROM m JOIN s ON s.from_date <= m.month AND m.month < s.to_date GROUP BY 1)
SELECT month, paid_rows, employees, ((2 * amt * 10000 + 12) // 24)::DECIMAL(38,0) * 0.0001::DECIMAL(5,4) AS monthly_cost FROM g
