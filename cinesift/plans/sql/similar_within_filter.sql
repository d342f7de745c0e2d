-- uses: films features scores
-- Films like film 1 at threshold 30 that are not adult and released 2000 to 2026.
SELECT f.id, s.similarity
FROM scores s JOIN films f ON f.id = s.b_id
WHERE s.a_id = 1 AND s.shares_label AND s.similarity >= 30
  AND f.adult = false AND year(f.release_year) BETWEEN 2000 AND 2026
