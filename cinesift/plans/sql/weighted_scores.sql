-- uses: films features scores
-- Weighted score of every film other than film 1 against film 1.
SELECT s.b_id AS id, s.similarity FROM scores s WHERE s.a_id = 1
