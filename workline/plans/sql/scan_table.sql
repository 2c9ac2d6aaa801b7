-- The whole salary table.
SELECT * FROM salaries
