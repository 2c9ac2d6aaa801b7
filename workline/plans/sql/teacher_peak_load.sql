WITH taught AS (
    SELECT DISTINCT s.teacher_no, s.student_no, s.course_no, c.start_date, c.end_date
    FROM students s JOIN courses c USING (course_no) WHERE c.start_date <= c.end_date
), starts AS (
    SELECT DISTINCT teacher_no, start_date AS day FROM taught
), loads AS (
    SELECT d.teacher_no, d.day, count(DISTINCT t.student_no) AS students, count(DISTINCT t.course_no) AS courses
    FROM starts d JOIN taught t ON t.teacher_no = d.teacher_no AND d.day BETWEEN t.start_date AND t.end_date GROUP BY ALL
), best AS (
    SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY teacher_no ORDER BY students DESC, day) = 1
)
SELECT t.teacher_no, coalesce(b.students, 0) AS peak_students, b.day AS peak_day, coalesce(b.courses, 0) AS peak_courses
FROM teachers t LEFT JOIN best b USING (teacher_no)
