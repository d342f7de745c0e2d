-- uses: films
-- The film with id 1.
SELECT * FROM films WHERE id = 1
