-- uses: films
-- Ids of films lasting 20 to 110 minutes inclusive.
SELECT id FROM films WHERE durationMins BETWEEN 20 AND 110
