-- Share of each department's 1 January members who leave during the year.
WITH y AS (SELECT unnest(range((SELECT min(year(from_date)) FROM dept_emp), (SELECT max(year(to_date)) + 1 FROM dept_emp)))::INT AS year),
d AS (SELECT DISTINCT * FROM dept_emp WHERE dept_no IS NOT NULL),
st AS (SELECT y.year, d.dept_no, d.emp_no FROM y JOIN d ON d.from_date <= make_date(y.year, 1, 1) AND make_date(y.year, 1, 1) < d.to_date),
e AS (SELECT emp_no, max(to_date) AS leave_date, bool_or(to_date > DATE '2026-01-01') AS cur FROM (SELECT DISTINCT * FROM salaries) GROUP BY 1),
lv AS (SELECT emp_no, leave_date FROM e WHERE NOT coalesce(cur, false) AND leave_date IS NOT NULL)
SELECT st.year, st.dept_no, count(DISTINCT st.emp_no) AS start_headcount,
       count(DISTINCT lv.emp_no) AS leavers,
       (count(DISTINCT lv.emp_no) / count(DISTINCT st.emp_no))::DOUBLE AS rate
FROM st LEFT JOIN lv ON lv.emp_no = st.emp_no AND year(lv.leave_date) = st.year
GROUP BY 1, 2
