-- Each manager assignment with the department's headcount on its first and last day (the last day of a
-- current assignment is 2026-01-01), and the entries and departures in between.
WITH de AS (
  SELECT DISTINCT dept_no, emp_no, from_date, to_date FROM dept_emp
  WHERE dept_no IS NOT NULL AND from_date IS NOT NULL AND to_date IS NOT NULL AND from_date < to_date),
m AS (
  SELECT dept_no, emp_no, from_date, to_date, CAST(least(to_date, DATE '2026-01-02') - INTERVAL 1 DAY AS DATE) AS last_day
  FROM (SELECT DISTINCT dept_no, emp_no, from_date, to_date FROM dept_manager
        WHERE dept_no IS NOT NULL AND from_date IS NOT NULL AND to_date IS NOT NULL)),
enters AS (
  SELECT DISTINCT d.dept_no, d.emp_no, d.from_date AS day FROM de d
  WHERE NOT EXISTS (SELECT 1 FROM de o WHERE o.dept_no = d.dept_no AND o.emp_no = d.emp_no
                    AND o.from_date < d.from_date AND o.to_date >= d.from_date)),
leaves AS (
  SELECT DISTINCT d.dept_no, d.emp_no, d.to_date AS day FROM de d
  WHERE NOT EXISTS (SELECT 1 FROM de o WHERE o.dept_no = d.dept_no AND o.emp_no = d.emp_no
                    AND o.from_date <= d.to_date AND o.to_date > d.to_date))
SELECT m.dept_no, m.emp_no, m.from_date, m.to_date, m.to_date > DATE '2026-01-01' AS is_current,
  (SELECT count(DISTINCT de.emp_no) FROM de WHERE de.dept_no = m.dept_no
     AND de.from_date <= m.from_date AND de.to_date > m.from_date) AS headcount_at_start,
  (SELECT count(DISTINCT de.emp_no) FROM de WHERE de.dept_no = m.dept_no
     AND de.from_date <= m.last_day AND de.to_date > m.last_day) AS headcount_at_end,
  (SELECT count(*) FROM enters e WHERE e.dept_no = m.dept_no AND e.day > m.from_date AND e.day <= m.last_day) AS joiners,
  (SELECT count(*) FROM leaves l WHERE l.dept_no = m.dept_no AND l.day > m.from_date AND l.day <= m.last_day) AS leavers
FROM m WHERE m.from_date <= m.last_day
