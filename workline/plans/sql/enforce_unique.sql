-- Teacher rows tagged; the smallest teacher_no keeps a phone number.
WITH p AS (SELECT *, CASE WHEN teacher_name IS NULL OR phone_no IS NULL THEN 'NULL_VALUE'
                          WHEN length(teacher_name) > 255 THEN 'TOO_LONG'
                          WHEN phone_no < -2147483648 OR phone_no > 2147483647 THEN 'OUT_OF_RANGE' END AS pre FROM teachers),
o AS (SELECT phone_no, min(teacher_no) AS owner FROM p WHERE pre IS NULL GROUP BY 1)
SELECT p.teacher_no, p.teacher_name, p.phone_no,
       coalesce(p.pre, CASE WHEN p.teacher_no <> o.owner THEN 'DUPLICATE_PHONE' END) AS error_code
FROM p LEFT JOIN o USING (phone_no)
