-- Teachers inserted twice without keys: 1..n, then n+1..2n, in stored teacher_no order.
WITH r AS (SELECT row_number() OVER (ORDER BY teacher_no) AS rn, teacher_name, phone_no FROM teachers),
n AS (SELECT count(*) AS n FROM teachers)
SELECT 1 AS load, rn::BIGINT AS teacher_no, teacher_name, phone_no FROM r
UNION ALL SELECT 2, (rn + n)::BIGINT, teacher_name, phone_no FROM r, n
