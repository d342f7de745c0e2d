-- Rows of the raw export whose source_id repeats.
SELECT 'source_id' AS column_name,
  (SELECT count(*) FROM film_rows) AS row_count,
  coalesce(sum(n), 0)::BIGINT AS unexpected_count,
  coalesce(sum(n), 0) = 0 AS success
FROM (SELECT source_id, count(*) AS n FROM film_rows WHERE source_id IS NOT NULL GROUP BY source_id HAVING count(*) >= 2)
