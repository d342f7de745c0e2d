-- uses: films occurrences
-- One row per label occurrence of each film.
SELECT id, genre FROM occurrences
