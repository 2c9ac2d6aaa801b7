-- Teachers holding the phone number of the lowest-numbered teacher that has one.
WITH p AS (SELECT phone_no FROM teachers WHERE phone_no IS NOT NULL ORDER BY teacher_no, phone_no LIMIT 1)
SELECT teacher_no, teacher_name, phone_no FROM teachers WHERE phone_no = (SELECT phone_no FROM p)
