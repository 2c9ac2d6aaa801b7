-- Phone numbers held by two or more teachers.
SELECT phone_no, count(*) AS teachers, min(teacher_no) AS first_teacher_no FROM teachers
WHERE phone_no IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
