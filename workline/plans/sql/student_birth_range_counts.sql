-- Rows and distinct students per birth-year range.
SELECT CASE WHEN year(birth_date) <= 2000 THEN 'p2000' WHEN year(birth_date) <= 2010 THEN 'p' || year(birth_date) ELSE 'pother' END AS birth_range,
       count(*) AS students, count(DISTINCT student_no) AS distinct_students
FROM students WHERE birth_date IS NOT NULL GROUP BY 1
