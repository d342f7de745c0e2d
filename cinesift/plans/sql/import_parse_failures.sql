-- Raw year, flag and duration text that parses to NULL.
SELECT line_no, 'release_year' AS field, release_year AS raw_value FROM film_rows
WHERE release_year IS NOT NULL
  AND NOT (length(release_year) = 4 AND regexp_full_match(release_year, '[0-9]{4}'))
UNION ALL
SELECT line_no, 'adult', adult FROM film_rows
WHERE adult IS NOT NULL
  AND lower(trim(adult, ' ')) NOT IN ('t', 'true', 'y', 'yes', '1', 'f', 'false', 'n', 'no', '0')
UNION ALL
SELECT line_no, 'duration', duration FROM film_rows
WHERE duration IS NOT NULL
  AND TRY_CAST(NULLIF(regexp_extract(duration, '[0-9]+'), '') AS INTEGER) IS NULL
