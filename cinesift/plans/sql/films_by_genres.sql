-- uses: films occurrences
-- Distinct films listing Action, SciFi, Sci-Fi or Comédie.
SELECT * FROM films WHERE id IN (
  SELECT id FROM occurrences
  WHERE genre IN ('Action', 'SciFi', 'Sci-Fi', 'Comédie', 'Nowhere') AND clean <> '')
