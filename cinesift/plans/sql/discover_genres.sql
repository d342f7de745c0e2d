-- uses: films occurrences
-- Labels with a non-empty slug.
SELECT DISTINCT genre AS original, clean FROM occurrences WHERE clean <> '' ORDER BY original
