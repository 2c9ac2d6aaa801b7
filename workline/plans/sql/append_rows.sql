-- Students as appended by column name.
SELECT student_no, teacher_no, course_no, student_name, email, birth_date FROM students
