-- Rows of the raw export with a NULL source_id.
SELECT 'source_id' AS column_name, count(*) AS row_count,
  count(*) FILTER (WHERE source_id IS NULL) AS unexpected_count,
  count(*) FILTER (WHERE source_id IS NULL) = 0 AS success
FROM film_rows
