-- uses: films
-- Films per distinct filter-mode token of each list facet.
SELECT facet, value, count(*) AS films FROM (
  SELECT DISTINCT id, 'director' AS facet, unnest(regexp_split_to_array(director, ',[ \t\n\x0B\f\r]*')) AS value FROM films
  UNION ALL
  SELECT DISTINCT id, 'country' AS facet, unnest(regexp_split_to_array(country, ',[ \t\n\x0B\f\r]*')) AS value FROM films
  UNION ALL
  SELECT DISTINCT id, 'genres' AS facet, unnest(regexp_split_to_array(genres, ',[ \t\n\x0B\f\r]*')) AS value FROM films
  UNION ALL
  SELECT DISTINCT id, 'cast' AS facet, unnest(regexp_split_to_array("cast", ',[ \t\n\x0B\f\r]*')) AS value FROM films
)
GROUP BY facet, value
