-- uses: films occurrences
-- Every distinct label with its slug.
SELECT DISTINCT genre AS original, clean FROM occurrences
