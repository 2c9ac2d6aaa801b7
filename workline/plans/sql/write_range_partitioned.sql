-- Rows per birth-year range folder (NULL dates in their own folder).
SELECT CASE WHEN birth_date IS NULL THEN NULL WHEN year(birth_date) <= 2000 THEN 'p2000'
            WHEN year(birth_date) <= 2010 THEN 'p' || year(birth_date) ELSE 'pother' END AS birth_range,
       count(*) AS rows
FROM students GROUP BY 1
