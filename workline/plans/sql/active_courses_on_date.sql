-- Courses running on 2024-03-01 with distinct enrolled students.
SELECT c.course_no, c.course_name, c.start_date, c.end_date, count(DISTINCT s.student_no) AS students
FROM courses c LEFT JOIN students s ON s.course_no = c.course_no
WHERE c.start_date <= DATE '2024-03-01' AND DATE '2024-03-01' <= c.end_date GROUP BY 1, 2, 3, 4
