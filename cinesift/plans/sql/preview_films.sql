-- uses: films
-- The first 20 films in id order.
SELECT * FROM films ORDER BY id LIMIT 20
