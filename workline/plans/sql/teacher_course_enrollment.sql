-- Distinct students and rows per teacher and course pair.
SELECT teacher_no, course_no, count(DISTINCT student_no) AS students, count(*) AS rows FROM students
WHERE course_no IS NOT NULL GROUP BY 1, 2
