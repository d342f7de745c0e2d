-- uses: films
-- Every distinct name in a film's lists, numbered within its kind and placed in its list.
SELECT id, role, kind, dense_rank() OVER (PARTITION BY kind ORDER BY encode(name)) - 1 AS entity_id, name, position
FROM (
  SELECT id, role, kind, name, CAST(row_number() OVER (PARTITION BY id, role ORDER BY first) AS INTEGER) AS position
  FROM (
    SELECT id, role, kind, name, min(place) AS first
    FROM (
      SELECT id, role, kind, unnest(range(len(parts))) AS place,
        unnest(list_transform(parts, lambda n: regexp_replace(n, '^[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS name
      FROM (
        SELECT id, 'director' AS role, 'person' AS kind, string_split(director, ',') AS parts FROM films
        UNION ALL SELECT id, 'cast', 'person', string_split("cast", ',') FROM films
        UNION ALL SELECT id, 'country', 'country', string_split(country, ',') FROM films
        UNION ALL SELECT id, 'genres', 'genre', string_split(genres, ',') FROM films
      )
    )
    WHERE name <> ''
    GROUP BY ALL
  )
)
