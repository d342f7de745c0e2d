-- uses: films
-- Ids of films whose adult flag is false.
SELECT id FROM films WHERE adult = false
