-- uses: films occurrences
-- Distinct labels, case-sensitive.
SELECT DISTINCT genre FROM occurrences
