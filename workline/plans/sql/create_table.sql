-- The three course tables after creation and loading.
SELECT 'students' AS table_name, true AS created, 6 AS columns, (SELECT count(*) FROM students) AS rows
UNION ALL SELECT 'teachers', true, 3, (SELECT count(*) FROM teachers)
UNION ALL SELECT 'courses', true, 4, (SELECT count(*) FROM courses)
