-- uses: films
-- The films_suite checks on the catalogue the build imports: NULL rows for not_null, rows of repeated
-- non-NULL values for unique.
WITH cells AS (
  SELECT c.column_name, c.v FROM (SELECT unnest([{'column_name': 'id', 'v': CAST("id" AS VARCHAR)}, {'column_name': 'title', 'v': CAST("title" AS VARCHAR)}, {'column_name': 'director', 'v': CAST("director" AS VARCHAR)}, {'column_name': 'cast', 'v': CAST("cast" AS VARCHAR)}, {'column_name': 'country', 'v': CAST("country" AS VARCHAR)}, {'column_name': 'release_year', 'v': CAST("release_year" AS VARCHAR)}, {'column_name': 'adult', 'v': CAST("adult" AS VARCHAR)}, {'column_name': 'durationMins', 'v': CAST("durationMins" AS VARCHAR)}, {'column_name': 'genres', 'v': CAST("genres" AS VARCHAR)}, {'column_name': 'description', 'v': CAST("description" AS VARCHAR)}]) AS c FROM films)
), per_value AS (
  SELECT column_name, v, count(*) AS n FROM cells GROUP BY column_name, v
), counted AS (
  SELECT column_name,
    sum(n) FILTER (WHERE v IS NULL) AS nulls,
    sum(n) FILTER (WHERE v IS NOT NULL AND n >= 2) AS repeats
  FROM per_value GROUP BY column_name
)
SELECT c.check_id, c.check_name, c.column_name,
  (SELECT count(*) FROM films) AS row_count,
  CAST(coalesce(CASE c.check_name WHEN 'not_null' THEN k.nulls ELSE k.repeats END, 0) AS BIGINT) AS unexpected_count,
  coalesce(CASE c.check_name WHEN 'not_null' THEN k.nulls ELSE k.repeats END, 0) = 0 AS success
FROM check_specs c LEFT JOIN counted k ON k.column_name = c.column_name
WHERE c.suite_name = 'films_suite'
