-- Course rows tagged with the first failing load rule.
SELECT course_no, CASE WHEN course_no IS NULL OR course_name IS NULL OR start_date IS NULL OR end_date IS NULL THEN 'NULL_VALUE'
                       WHEN length(course_name) > 255 THEN 'TOO_LONG' END AS error_code FROM courses
