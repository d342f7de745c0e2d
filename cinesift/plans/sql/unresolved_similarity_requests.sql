-- uses: films
-- Logged similarity requests naming no film, with the reason.
WITH requests AS (
  SELECT DISTINCT ON (request_id) request_id, film_id FROM similarity_requests
)
SELECT request_id, film_id,
  CASE WHEN NOT regexp_full_match(film_id, '[0-9]{1,18}') THEN 'malformed' ELSE 'unknown' END AS reason
FROM requests
WHERE NOT regexp_full_match(film_id, '[0-9]{1,18}')
   OR TRY_CAST(film_id AS BIGINT) NOT IN (SELECT id FROM films)
