-- uses: films
-- One complete record for the copies of each film: same title, year and directors.
SELECT min(id) AS id,
  arg_min(title, id) FILTER (WHERE title IS NOT NULL) AS title,
  arg_min(director, id) FILTER (WHERE director IS NOT NULL) AS director,
  arg_min("cast", id) FILTER (WHERE "cast" IS NOT NULL) AS "cast",
  arg_min(country, id) FILTER (WHERE country IS NOT NULL) AS country,
  arg_min(release_year, id) FILTER (WHERE release_year IS NOT NULL) AS release_year,
  arg_min(adult, id) FILTER (WHERE adult IS NOT NULL) AS adult,
  arg_min(durationMins, id) FILTER (WHERE durationMins IS NOT NULL) AS durationMins,
  arg_min(genres, id) FILTER (WHERE genres IS NOT NULL) AS genres,
  arg_min(description, id) FILTER (WHERE description IS NOT NULL) AS description,
  count(*) AS copies
FROM (
  SELECT *, CASE WHEN t <> '' AND release_year IS NOT NULL AND len(d) > 0 THEN NULL ELSE id END AS alone
  FROM (
    SELECT *,
      trim(regexp_replace(lower(title), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS t,
      list_sort(list_distinct(list_filter(list_transform(string_split(director, ','),
        lambda n: trim(regexp_replace(lower(n), '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))), lambda n: n <> ''))) AS d
    FROM films
  )
)
GROUP BY CASE WHEN alone IS NULL THEN t END, CASE WHEN alone IS NULL THEN release_year END,
  CASE WHEN alone IS NULL THEN d END, alone
