-- uses: films
-- The ten most requested films of each day, with their rank among all films requested the day before.
WITH requests AS (
  SELECT DISTINCT ON (request_id) request_id, film_id, requested_at FROM similarity_requests
), counts AS (
  SELECT CAST(requested_at AS DATE) AS day, f.id, f.title, count(*) AS requests
  FROM requests JOIN films f ON f.id = TRY_CAST(film_id AS BIGINT)
  WHERE regexp_full_match(film_id, '[0-9]{1,18}')
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, id) AS INTEGER) AS rank FROM counts
)
SELECT r.day, r.rank, r.id, r.title, r.requests, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.id = r.id AND p.day = r.day - 1
WHERE r.rank <= 10
