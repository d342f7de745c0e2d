-- uses: films occurrences
-- Occurrences of each label with a non-empty slug, as a double.
SELECT genre, CAST(count(*) AS DOUBLE) AS count_estimate FROM occurrences WHERE clean <> '' GROUP BY genre
