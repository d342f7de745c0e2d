-- uses: films features scores
-- Films sharing a label with film 1 and scoring at least 50, best first.
SELECT f.*, s.similarity
FROM scores s JOIN films f ON f.id = s.b_id
WHERE s.a_id = 1 AND s.shares_label AND s.similarity >= 50
ORDER BY s.similarity DESC, f.id
