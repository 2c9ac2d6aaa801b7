-- Distinct titles as stored.
SELECT DISTINCT title FROM titles
