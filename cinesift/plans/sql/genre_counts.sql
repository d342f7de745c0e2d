-- uses: films occurrences
-- Occurrences of each label with a non-empty slug.
SELECT genre, count(*) AS row_count FROM occurrences WHERE clean <> '' GROUP BY genre
