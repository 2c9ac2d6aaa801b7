-- Distinct students per teacher plus students of unknown teachers.
SELECT t.teacher_no, t.teacher_name, count(DISTINCT s.student_no) AS students
FROM teachers t LEFT JOIN students s ON s.teacher_no = t.teacher_no GROUP BY 1, 2
UNION ALL
SELECT NULL::BIGINT, NULL::VARCHAR, count(DISTINCT student_no) FROM students
WHERE teacher_no NOT IN (SELECT teacher_no FROM teachers) HAVING count(DISTINCT student_no) > 0
