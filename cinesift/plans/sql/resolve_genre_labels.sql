-- uses: films occurrences
-- Each label asked for in the search log with its slug, or NULL.
WITH asked AS (
  SELECT DISTINCT label FROM (SELECT unnest(genres) AS label FROM search_requests) WHERE label IS NOT NULL
), dictionary AS (
  SELECT DISTINCT genre AS original, clean FROM occurrences WHERE clean <> ''
)
SELECT a.label, d.clean FROM asked a LEFT JOIN dictionary d ON d.original = a.label
