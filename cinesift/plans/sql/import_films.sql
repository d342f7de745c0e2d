-- uses: films
-- The typed films table.
SELECT * FROM films
