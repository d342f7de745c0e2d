-- uses: films
-- Values searched for that no film carries, with the distinct searches asking for each.
SELECT facet, value, count(DISTINCT request_id) AS requests
FROM (
  SELECT DISTINCT 'director' AS facet, unnest("directors") AS value, request_id FROM search_requests
  UNION ALL
  SELECT DISTINCT 'country' AS facet, unnest("countries") AS value, request_id FROM search_requests
  UNION ALL
  SELECT DISTINCT 'genres' AS facet, unnest("genres") AS value, request_id FROM search_requests
  UNION ALL
  SELECT DISTINCT 'cast' AS facet, unnest("cast") AS value, request_id FROM search_requests
) AS asked
WHERE value IS NOT NULL AND (facet, value) NOT IN (SELECT (facet, value) FROM (
  SELECT 'director' AS facet, unnest(regexp_split_to_array("director", ',[ \t\n\x0B\f\r]*')) AS value FROM films
  UNION ALL
  SELECT 'country' AS facet, unnest(regexp_split_to_array("country", ',[ \t\n\x0B\f\r]*')) AS value FROM films
  UNION ALL
  SELECT 'genres' AS facet, unnest(regexp_split_to_array("genres", ',[ \t\n\x0B\f\r]*')) AS value FROM films
  UNION ALL
  SELECT 'cast' AS facet, unnest(regexp_split_to_array("cast", ',[ \t\n\x0B\f\r]*')) AS value FROM films
) WHERE value IS NOT NULL)
GROUP BY facet, value
