-- uses: films
-- The 20 films with the most distinct similarity requests.
WITH requests AS (
  SELECT DISTINCT ON (request_id) request_id, film_id FROM similarity_requests
), counts AS (
  SELECT TRY_CAST(film_id AS BIGINT) AS id, count(*) AS requests FROM requests
  WHERE regexp_full_match(film_id, '[0-9]{1,18}')
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY c.requests DESC, c.id) AS INTEGER) AS rank, c.id, f.title, c.requests
FROM counts c JOIN films f ON f.id = c.id
ORDER BY rank LIMIT 20
