-- Students born on 2005-01-29.
SELECT student_no, teacher_no, course_no, student_name, email, birth_date FROM students WHERE birth_date = DATE '2005-01-29'
