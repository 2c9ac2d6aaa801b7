-- Titles grouped ignoring case and accents, with their smallest spelling.
SELECT min(title COLLATE "binary") AS title, count(*) AS rows FROM titles WHERE title IS NOT NULL
GROUP BY strip_accents(lower(nfc_normalize(title)))
