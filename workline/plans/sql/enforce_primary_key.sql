-- Student rows tagged by required columns, lengths and the (student_no, birth_date) key.
WITH p AS (SELECT *, CASE WHEN student_no IS NULL OR teacher_no IS NULL OR course_no IS NULL OR student_name IS NULL
                               OR email IS NULL OR birth_date IS NULL THEN 'NULL_VALUE'
                          WHEN length(student_name) > 255 OR length(email) > 255 THEN 'TOO_LONG' END AS pre FROM students),
r AS (SELECT *, CASE WHEN pre IS NOT NULL THEN pre
                     WHEN row_number() OVER (PARTITION BY student_no, birth_date, pre IS NULL
                          ORDER BY teacher_no, course_no, student_name COLLATE "binary", email COLLATE "binary") > 1
                     THEN 'DUPLICATE_KEY' END AS error_code FROM p)
SELECT student_no, teacher_no, course_no, student_name, email, birth_date,
       CASE WHEN error_code IS NULL THEN CASE WHEN year(birth_date) <= 2000 THEN 'p2000' WHEN year(birth_date) <= 2010
            THEN 'p' || year(birth_date) ELSE 'pother' END END AS birth_range, error_code
FROM r
