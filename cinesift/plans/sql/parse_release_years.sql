-- Dates parsed from raw release-year text.
SELECT line_no, release_year,
  CASE WHEN length(release_year) = 4 AND regexp_full_match(release_year, '[0-9]{4}')
       THEN make_date(CAST(release_year AS INTEGER), 1, 1) END AS release_date
FROM film_rows
