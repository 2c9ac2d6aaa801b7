-- Students whose email matches, ignoring case and accents, the upper-cased email of the lowest student number.
WITH e AS (SELECT upper(email) AS e FROM students WHERE email IS NOT NULL ORDER BY student_no, email LIMIT 1)
SELECT student_no, teacher_no, course_no, student_name, email, birth_date FROM students
WHERE strip_accents(lower(nfc_normalize(email))) = strip_accents(lower(nfc_normalize((SELECT e FROM e))))
