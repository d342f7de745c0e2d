-- uses: films
-- Ids of films released 2010 to 2020 inclusive.
SELECT id FROM films WHERE year(release_year) BETWEEN 2010 AND 2020
