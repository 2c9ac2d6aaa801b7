-- Student value combinations (ignoring student_no) occurring more than once; case/accent-insensitive strings.
WITH k AS (SELECT teacher_no, course_no, birth_date, student_name, email,
                  strip_accents(lower(nfc_normalize(student_name))) AS kn, strip_accents(lower(nfc_normalize(email))) AS ke FROM students)
SELECT teacher_no, course_no, min(student_name COLLATE "binary") AS student_name, min(email COLLATE "binary") AS email,
       birth_date, count(*) AS dup_count
FROM k GROUP BY teacher_no, course_no, kn, ke, birth_date HAVING count(*) > 1
