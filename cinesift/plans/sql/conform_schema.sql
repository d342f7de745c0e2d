-- uses: films
-- The films table held to the films_narrow schema.
SELECT id, title, release_year, CAST(durationMins AS DOUBLE) AS durationMins, adult FROM films
