-- uses: films occurrences
-- Distinct films of the Drama and Comedy subsets.
SELECT * FROM films WHERE id IN (
  SELECT id FROM occurrences WHERE genre IN ('Drama', 'Comedy') AND clean <> '')
