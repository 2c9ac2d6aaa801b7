-- Interval defects per history table and employee; overlapping pairs by brute force.
WITH raw AS (
  SELECT 'salaries' AS t, emp_no, salary::VARCHAR AS v, from_date, to_date FROM salaries
  UNION ALL SELECT 'dept_emp', emp_no, dept_no, from_date, to_date FROM dept_emp
  UNION ALL SELECT 'titles', emp_no, title, from_date, to_date FROM titles
  UNION ALL SELECT 'dept_manager', emp_no, dept_no, from_date, to_date FROM dept_manager),
d AS (SELECT DISTINCT * FROM raw),
rep AS (SELECT t, emp_no, 'REPEATED_ROW' AS issue, count(*) - count(DISTINCT (v, from_date, to_date)) AS n
        FROM raw GROUP BY 1, 2),
simple AS (
  SELECT t, emp_no, 'NULL_TO_DATE' AS issue, count(*) FILTER (WHERE to_date IS NULL) AS n FROM d GROUP BY 1, 2
  UNION ALL SELECT t, emp_no, 'REVERSED', count(*) FILTER (WHERE to_date < from_date) FROM d GROUP BY 1, 2
  UNION ALL SELECT t, emp_no, 'ZERO_LENGTH', count(*) FILTER (WHERE to_date = from_date) FROM d GROUP BY 1, 2
  UNION ALL SELECT t, emp_no, 'MULTIPLE_CURRENT', CASE WHEN count(*) FILTER (WHERE to_date > DATE '2026-01-01') > 1
                 THEN count(*) FILTER (WHERE to_date > DATE '2026-01-01') ELSE 0 END FROM d GROUP BY 1, 2),
v AS (SELECT *, row_number() OVER () AS rid FROM d WHERE from_date < to_date),
ov AS (SELECT a.t, a.emp_no, 'OVERLAP' AS issue, count(*) AS n FROM v a JOIN v b
         ON a.t = b.t AND a.emp_no = b.emp_no AND a.rid < b.rid AND a.from_date < b.to_date AND b.from_date < a.to_date
       GROUP BY 1, 2)
SELECT t AS table_name, emp_no, issue, n::BIGINT AS n FROM (SELECT * FROM rep UNION ALL SELECT * FROM simple UNION ALL SELECT * FROM ov)
WHERE n > 0
