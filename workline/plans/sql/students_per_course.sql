-- Distinct students per course.
SELECT c.course_no, c.course_name, count(DISTINCT s.student_no) AS students
FROM courses c LEFT JOIN students s ON s.course_no = c.course_no GROUP BY 1, 2
