-- The typed films table computed from the raw export (DuckDB dialect).
SELECT
  CAST(row_number() OVER (ORDER BY line_no) - 1 AS BIGINT) AS id,
  title,
  director,
  "cast",
  country,
  CASE WHEN length(release_year) = 4 AND regexp_full_match(release_year, '[0-9]{4}')
       THEN make_date(CAST(release_year AS INTEGER), 1, 1) END AS release_year,
  CASE WHEN lower(trim(adult, ' ')) IN ('t', 'true', 'y', 'yes', '1') THEN true
       WHEN lower(trim(adult, ' ')) IN ('f', 'false', 'n', 'no', '0') THEN false END AS adult,
  TRY_CAST(NULLIF(regexp_extract(duration, '[0-9]+'), '') AS INTEGER) AS durationMins,
  genres,
  description
FROM film_rows
